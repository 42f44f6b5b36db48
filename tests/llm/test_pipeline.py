"""All stages of the corpus pipeline in a row, and the operators on tables with unusual column names."""

import os
import random

import numpy as np
import tiktoken

import corpus_pipeline
from cardmetrics.llm import chat_format, pii, quality_rules, sharding, vocabulary


def test_every_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    # All documents are made up for the test.
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choices([f"word{k}" for k in range(300)], k=n))
    notice = "All rights reserved by the publisher of this page"
    rows = [(k, f"{text(60)}\n{notice}\n{text(5)}", f"site{k % 15}") for k in range(40)]
    copied = text(80)
    rows += [(100 + k, f"{copied} end{k}", f"site{k}") for k in range(3)] + [(200, "too short", "site1"), (201, None, "site1")]
    rows += [(300, f"{text(40)} write to someone@mail.example.com {text(5)}", "site2")]
    docs = spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    results = [docs]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        results.append(stage(spark, results[-1], str(tmp_path)))
        results[-1].write.parquet(f"{tmp_path}/stage{k}")
        results[-1] = spark.read.parquet(f"{tmp_path}/stage{k}")
    good, cleaned, single, masked, packed = ({x.doc_id: x for x in result.collect()} for result in results[1:])
    assert all(result.columns == docs.columns for result in results[1:5])
    assert set(good) == {i for i, *_ in rows if i not in (200, 201)}
    assert set(cleaned) == set(good) and not any(notice in x.text for x in cleaned.values())
    assert set(single) == set(good) - {101, 102}
    assert set(masked) == set(single) == set(packed) and "<email>" in masked[300].text
    ranks = vocabulary.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("ranks", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = sorted(results[-1].where("doc_id = 300").collect(), key=lambda x: x.start)
    ids = np.concatenate([np.frombuffer(x.tokens, "<u4") for x in pieces]).tolist()
    assert coder.decode(ids[:-1]) == masked[300].text


def test_columns_may_have_any_name(spark):
    rows = [(k, f"some words number {k} " * 12, "en", k, "x", "y") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, shard long, slot string, `page url` string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    sharded = sharding.shard_documents(docs, 4)
    assert sharded.select("doc_id").distinct().count() == 30 and sharded.where("shard between 0 and 3").count() == 30
    assert pii.mask_personal_data(docs).columns == quality_rules.keep_good_documents(docs, labels).columns == docs.columns
    assert pii.mask_personal_data(docs).exceptAll(docs).isEmpty()


def test_only_names_of_speakers_are_cut_from_turns(spark):
    # Invented chat turns; two of them open with words before a colon that name nobody.
    said = ["hello there", "good day to you"] * 200 + ["Warning: do not touch", "https://example.org is down"]
    rows = [(k, f"User: {x}\nAssistant: fine", [1, 2]) for k, x in enumerate(said)]
    made = spark.createDataFrame(rows, "conv_id long, text string, states array<long>")
    model = chat_format.fit_model(made)
    assert chat_format.parse_turns("User: hello there\nWarning: do not touch", model)[0][1].startswith("hello there")
    for text in ("Warning: do not touch", "https://example.org is down"):
        turns = chat_format.parse_turns(text, model)
        assert turns[0][1] == text
