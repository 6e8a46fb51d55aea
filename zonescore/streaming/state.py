"""Per-document page sets kept in streaming state.

The function here runs inside Python workers. The module registers itself to
be pickled by value, so workers need no installed copy of this package.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("page_nos", T.ArrayType(T.IntegerType())),
        T.StructField("texts", T.ArrayType(T.StringType())),
        T.StructField("fetched", T.ArrayType(T.LongType())),
    ]
)
PAGE_SET_SCHEMA = T.StructType([T.StructField("url", T.StringType()), *PAGE_STATE_SCHEMA.fields])


def merge_page_sets(key, batches, state):
    """Add a document's newly arrived pages to its set of distinct pages seen so far.

    Exact repeated page rows count once. Emits the document's whole page set,
    so the caller can re-derive the document from everything seen.
    """
    seen = set()
    if state.exists:
        page_nos, texts, fetched = state.get
        seen.update(zip(page_nos, texts, fetched))
    for batch in batches:
        seen.update(zip(batch["page_no"].tolist(), batch["text"].tolist(), batch["fetched_us"].tolist()))
    page_nos, texts, fetched = (list(column) for column in zip(*seen)) if seen else ([], [], [])
    state.update((page_nos, texts, fetched))
    yield pd.DataFrame({"url": [key[0]], "page_nos": [page_nos], "texts": [texts], "fetched": [fetched]})
