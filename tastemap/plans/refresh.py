"""Scheduled refresh job: ingest new messages, retrain on the full history, publish, and recommend."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tastemap.entities import TRANSACTIONS
from tastemap.model import EmptyVocabularyError, SkipGram
from tastemap.operators.recommend import (
    DEFAULT_TOP_K,
    format_recommendations,
    find_nearest_products,
)
from tastemap.plans.training import train_and_publish
from tastemap.sources.landed import LandingZone
from tastemap.sources.models import ModelStore
from tastemap.sources.shop import Shop
from tastemap.sources.topics import Topic
from tastemap.streaming.ingest import drain_all, zone_with_history


def refresh(
    zone: LandingZone,
    topics: Mapping[str, Topic],
    store: ModelStore,
    settings: SkipGram = SkipGram(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run one refresh and return each buyer's top ``k`` recommendations from the newly published release.

    Safe to retry after a failure at any point: no message is ingested twice, and the previous release
    is served until the new one is complete.
    """
    drain_all(zone, topics)
    release = train_and_publish(zone.spark, zone.folder(TRANSACTIONS), store, settings)
    return format_recommendations(
        find_nearest_products(release.users.vectors, release.model, k)
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the landed history and all three topic backlogs, and return ten recommendations per buyer."""
    shop = Shop(spark, data_dir)
    zone = zone_with_history(shop)
    try:
        return refresh(zone, shop.topics(), ModelStore(spark, f"{zone.root}/models"))
    except EmptyVocabularyError:
        return spark.createDataFrame(
            [], "user_id bigint, rank int, product_id string, similarity double"
        )
