import os

import pytest

from ledgerline.llm.piece_decoding import decoded
from ledgerline.llm.sampled_pieces import sampled


def test_every_sampled_segmentation_decodes_to_its_text(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    texts = ["", "plain words", "Ünïcode 漢字 😀 text", "one long text about pieces " * 500 + "end", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = decoded(sampled(docs, ["id"], path), path).collect()
    assert len(got) > 2 * len(texts) and all(r.text == texts[r.id] for r in got)


def test_missing_ids(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, None, "x"), (2, [], "x"), (3, [300, None], "x")], "id int, piece_ids array<int>, text string")
    assert {r.id: r.text for r in decoded(rows, path).collect()} == {1: None, 2: "", 3: None}
    assert decoded(rows.limit(0), path).count() == 0
    with pytest.raises(Exception, match="(?i)range|piece"):
        decoded(spark.createDataFrame([([10**8],)], "piece_ids array<int>"), path).collect()
