from tastemap.cli import main

main()
