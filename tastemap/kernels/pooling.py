"""Sum pooling of product vectors by user, for a block of purchases."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemap.kernels.arrays import to_list_array


def sum_vectors_by_user(size: int, purchases: pa.Table, products: pa.Table) -> pa.Table:
    """Return each user's purchase count, count of purchases found in ``products``, and sum of their vectors."""
    user_ids = pc.unique(purchases["user_id"])
    user_idx = pc.index_in(purchases["user_id"], user_ids).to_numpy().astype(np.intp)
    product_idx = pc.index_in(
        purchases["product_id"], products["product_id"].combine_chunks()
    )
    matched_user_idx, product_idx = user_idx[
        product_idx.is_valid().to_numpy()
    ], product_idx.drop_null().to_numpy().astype(np.intp)
    columns = np.ascontiguousarray(
        pc.list_flatten(products["vector"]).to_numpy().reshape(-1, size).T
    )
    totals = [
        np.bincount(matched_user_idx, column.take(product_idx), len(user_ids))
        for column in columns
    ]
    return pa.table(
        {
            "user_id": user_ids,
            "purchases": np.bincount(user_idx),
            "known_purchases": np.bincount(matched_user_idx, minlength=len(user_ids)),
            "total": to_list_array(np.stack(totals, axis=1, dtype=np.float64)),
        }
    )
