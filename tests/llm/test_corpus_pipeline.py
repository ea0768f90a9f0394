"""The pipeline's stages hand on documents and drop what they should."""

import importlib
import os
import sys

from reposcope.llm import tables

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_chain(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = tables.read(spark, root, "documents")
    left = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        kept = tables.kept(stage(spark, docs, root), "stage")
        assert kept.columns == docs.columns
        docs = kept
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[2] > left[3] > left[4] > left[0] // 2
    packed = pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == left[-1]
