"""The corpus operators on small rows made up for the tests, against plain restatements of what they promise."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmetrics.llm import (byte_bpe, chat_format, components, exact_dedup, key_filter, line_dedup, ngram_join, packing, pii, quality_rules,
                             sharding, text_arrays, toxicity, vocabulary)

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row string, spans string"
TEXT = st.text(st.sampled_from(list("aAbé1 \n\t.@+-日#\x1c　")), max_size=40)


def table(spark, rows):
    """Documents whose further columns are named like the operators' own ones."""
    return spark.createDataFrame([(i, t, "en", f"s{k % 12}", None if t is None else len(t), True, "r", "s") for k, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def rows():
    """Near and exact copies, repeated rows, shared lines, nulls, empty and very long texts."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    made = [(k, " ".join(draw.choices(words, k=draw.choice((0, 3, 5, 7, 12, 40, 200))))) for k in range(60)]
    for k in range(60, 110):
        copy = made[draw.randrange(60)][1].split(" ")
        for _ in range(draw.randrange(3)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        made.append((k, " ".join(copy).upper() if k % 3 else "  \n".join(copy)))
    made += [(200, None), (201, ""), (202, " \n\t"), (203, "a"), (203, "a"), (None, "a"), (None, None), (204, "long " * 90_000)]
    return made


def test_words_match_a_regular_expression():
    texts = ["", "a", " a b", "é　日 x\x1c", None, "ab", "x" * 700_000 + " y", "A a"]
    found = text_arrays.words(pa.array(texts), fold_case=True, count=(text_arrays.LEADING,))
    expected = [re.findall(WORD, x or "") for x in texts]
    assert np.diff(found.bounds).tolist() == [len(x) for x in expected]
    assert found.counts[0].tolist() == [len(w) for x in expected for w in x]
    assert found.hashes[-1] == found.hashes[-2] == found.hashes[0]


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_all_pairs_compared(spark, rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if x == old else x for x in group]
    name = {g: min((i for (i, _), x in zip(rows, group) if x == g and i is not None), default=None) for g in group}
    found = ngram_join.similar_groups(table(spark, rows)).collect()
    key = lambda x: tuple((v is None, v or 0) for v in x)
    assert sorted(map(tuple, found), key=key) == sorted(((i, len(s), name[g]) for (i, _), s, g in zip(rows, sets, group)), key=key)
    kept = ngram_join.keep_one_of_each_group(table(spark, rows))
    assert kept.columns == table(spark, rows).columns
    assert {x.doc_id for x in kept.collect()} == {i for (i, _), g in zip(rows, group) if name[g] == i}


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    text = {x: " ".join(f"{x}{k}" for k in range(60)) for x in "abcd"}
    rows = [(1, text["b"]), (5, text["a"]), (5, text["b"]), (7, text["a"] + " more"), (8, text["c"]), (8, text["c"]),
            (None, text["d"]), (None, text["d"] + " more"), (None, text["d"]), (None, text["b"]), (9, ""), (9, "")]
    kept = sorted((x.text, x.doc_id) for x in ngram_join.keep_one_of_each_group(table(spark, rows)).collect())
    assert [(i, x[:2]) for x, i in kept if x[:1] != "d"] == [(9, ""), (9, ""), (5, "a0"), (1, "b0"), (8, "c0")]
    assert [i for x, i in kept if x[:1] == "d"] == [None]


def test_only_copies_are_joined_when_one_of_each_group_is_kept(spark, monkeypatch):
    joined, make = [], key_filter.key_filter
    monkeypatch.setattr(ngram_join, "key_filter", lambda keys: (joined.append(keys.count()), make(keys))[1])
    rows = [(k, " ".join(f"own{k}x{i}" for i in range(30))) for k in range(20)]
    kept = ngram_join.keep_one_of_each_group(table(spark, [*rows, (20, rows[3][1]), (21, rows[3][1].upper())]))
    assert {x.doc_id for x in kept.collect()} == set(range(20)) and joined[-1] == 2


def test_similar_sets_always_share_a_signature():
    draw, allocated = np.random.default_rng(5), ngram_join.allocation(75)
    for _ in range(1500):
        size = int(draw.integers(3, 900))
        both = np.unique(draw.integers(0, 2 ** 64, size, np.uint64))
        most = ngram_join.differences(both.size, both.size, 75)
        cut, added = both[int(draw.integers(0, most // 2 + 1)):], draw.integers(0, 2 ** 64, most // 3, np.uint64)
        other = np.unique(np.append(cut, added))
        if 100 * cut.size >= 75 * (both.size + added.size):
            a, b = (np.concatenate([x.values for x in ngram_join.signatures(s, 75, allocated)]) for s in (both, other))
            assert np.intersect1d(a, b).size


def test_signatures_do_not_grow_with_large_sets():
    draw, allocated = np.random.default_rng(6), ngram_join.allocation(75)
    for size in (200, 3_000, 50_000):
        found = ngram_join.signatures(np.unique(draw.integers(0, 2 ** 64, size, np.uint64)), 75, allocated)
        assert sum(x.values.size for x in found) <= 64 and all(x.spare < 16 for x in found)


def near_copies(count):
    """Made-up texts: one of 80 words, and copies of it in which up to nine words differ."""
    draw = random.Random(11)
    original = [f"w{k}" for k in range(80)]
    copies = [original]
    for k in range(1, count):
        copies.append(list(original))
        for place in draw.sample(range(80), k % 10):
            copies[-1][place] = f"new{k}x{place}"
    return [" ".join(x) for x in copies]


def linked(sets):
    """The first set that each is connected to, all pairs compared."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return group


def test_a_large_group_of_near_copies_gives_fewer_links_than_sets():
    texts = near_copies(300)
    sets = list(ngram_join._sets(pa.array(texts), 5))
    expected = linked([shingles(x) for x in texts])
    assert 1 < len(set(expected)) < len(sets)
    group = list(range(len(sets)))
    links = ngram_join.connecting_links(sets, np.zeros(len(sets)), 75)
    for pair in links:
        low, high = sorted(group[x] for x in pair)
        group = [low if x == high else x for x in group]
    assert group == expected and len(links) == len(sets) - len(set(expected))


def test_groups_stay_the_same_when_large_ones_are_compared_in_parts(spark):
    texts = near_copies(120)
    found = ngram_join.similar_groups(table(spark, enumerate(texts)), part_shingles=2_000).collect()
    assert [x.component_id for x in sorted(found, key=lambda x: x.doc_id)] == linked([shingles(x) for x in texts])


@pytest.mark.parametrize("most_bits", [12, 27])
def test_a_key_filter_lets_all_keys_pass_and_few_others(spark, most_bits):
    hashes = spark.range(3_000).select("id", F.xxhash64("id").alias("hash"))
    listed = key_filter.key_filter(hashes.where("id < 1000").select("hash"), most_bits)
    found = {x.id for x in hashes.where(listed("hash")).collect()}
    assert found >= set(range(1000)) and len(found) < 1000 + (1000 if most_bits == 12 else 200)
    assert not hashes.where(key_filter.key_filter(hashes.where("false").select("hash"))("hash")).count()


def test_components_of_chains_stars_and_loops(spark):
    digest = lambda k: hashlib.md5(str(k).encode()).hexdigest()
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 120)] + [(200, 200), (7, 3)]
    found = {x.node: x.component for x in components.connected_components(
        spark.createDataFrame([(digest(a), digest(b)) for a, b in links], "a string, b string"), "tests").collect()}
    assert len({found[digest(k)] for k in range(61)}) == 1 and len(set(found.values())) == 2 and len(found) == 81


def test_exact_duplicates(spark, rows):
    found = exact_dedup.exact_duplicates(table(spark, rows)).collect()
    normal = [re.sub(SPACE, " ", text or "") for _, text in rows]
    assert len(found) == len(rows)
    for digest, text in {hashlib.sha256(x.encode()).hexdigest(): x for x in normal}.items():
        group = [x for x in found if x.text_sha256 == digest]
        ids = [i for (i, _), x in zip(rows, normal) if x == text]
        assert {x.keep_id for x in group} == {min((i for i in ids if i is not None), default=None)}
        assert {x.group_size for x in group} == {len(ids)} == {len(group)} and sum(x.kept for x in group) == 1


def test_shards_are_whole_shuffled_and_grow_in_one_place(spark, rows, tmp_path):
    found = sharding.shard_documents(table(spark, rows)).collect()
    assert sorted((x.size, x.text_crc32) for x in found) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    for shard in range(8):
        assert sorted(x.slot for x in found if x.shard == shard) == list(range(sum(x.shard == shard for x in found)))
    assert all(x.grown_shard in (x.shard, 8) for x in found)
    nine = {x.doc_id: x.shard for x in sharding.shard_documents(table(spark, rows), 9).collect()}
    assert all(nine[x.doc_id] == x.grown_shard for x in found)
    sharding.write_shards(sharding.shuffle_into_shards(table(spark, rows), 3, bucket_bytes=10_000), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(x.text or "" for x in written) == sorted(t or "" for _, t in rows)
    assert all(sorted(x.slot for x in written if x.shard == k) == list(range(sum(x.shard == k for x in written))) for k in range(3))


def test_sharding_writes_the_whole_documents(spark, rows, monkeypatch):
    paths, write = [], sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda sharded, path: (paths.append(path), write(sharded, path)))
    sharding.shard_documents(table(spark, rows))
    assert sorted(x.text or "" for x in spark.read.parquet(*paths).collect()) == sorted(t or "" for _, t in rows)


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_byte_pairs_equal_the_reference_coder(text):
    ranks = vocabulary.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    state = test_byte_pairs_equal_the_reference_coder.__dict__
    coder = state.setdefault("coder", byte_bpe.BytePairCoder(ranks))
    known = state.setdefault("known", tiktoken.Encoding("known", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
    assert coder.encode(text).tolist() == known.encode_ordinary(text)


def test_round_trip(spark, rows, ranks):
    found = byte_bpe.round_trip(table(spark, rows), ranks).collect()
    assert sorted(x.decoded_sha256 for x in found) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)


def test_pieces_are_powers_of_two_and_give_back_every_text(spark, rows, ranks):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.cut_documents(table(spark, [x for x in rows if x[0] is not None and x[0] != 203]), ranks).collect()
    assert all(x.length & (x.length - 1) == 0 and x.length <= 2048 and len(x.tokens) == 4 * x.length for x in pieces)
    for doc_id, text in rows:
        if doc_id is not None and doc_id != 203:
            own = sorted((x for x in pieces if x.doc_id == doc_id), key=lambda x: x.start)
            ids = np.frombuffer(b"".join(x.tokens for x in own), "<u4").tolist()
            assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 1] and own[0].doc_tokens == len(ids)
    packed = packing.pack_documents(table(spark, rows), ranks).collect()
    assert len({x.sequence_id for x in packed}) == len(packed) and {x.offset for x in packed} == {0}
    assert [x.length for x in sorted(packed, key=lambda x: x.sequence_id)] == sorted(x.length for x in packed)


def test_counts_of_words_and_repeats(spark, rows):
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (None, 1), (2, None)], "doc_id long, quality long")
    extra = [(300, "a b c d e f g h i j " * 4), (301, "x y\nx y\n \n \nz"), (302, "#a *b")]
    found = {x.doc_id: x for x in quality_rules.rate_documents(table(spark, rows + extra), labels).collect()}
    for doc_id, text in extra + [x for x in rows if x[0] is not None]:
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        many = {x for x in runs if len(text) < 5000 and runs.count(x) > 1} or set(runs if len(text or "") >= 5000 else ())
        covered = {i + k for i, x in enumerate(runs) if x in many for k in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[doc_id])[1:6] == expected
        assert found[doc_id].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_cutoffs_lose_few_good_documents():
    draw, level, lost = np.random.default_rng(1), 0.05, 0
    for _ in range(200):
        values = np.arange(101)
        good = np.bincount(np.minimum(draw.geometric(0.2, 4000), 100), minlength=101)
        poor = np.bincount(np.minimum(draw.geometric(0.05, 500), 100), minlength=101)
        cutoff = quality_rules.best_cutoff(values, good, poor, 0.02, level)
        lost += 0.8 ** cutoff > 0.02
    assert lost <= 2 * level * 200
    assert quality_rules.best_cutoff(values, good[:] * 0 + (values == 3) * 50, poor, 0.02, level) == 100
    assert quality_rules.binomial_tail(0, 100, 0.02) == pytest.approx(0.98 ** 100)


def test_lines_of_many_sites_go(spark):
    notice = "All rights are reserved by us ."
    texts = [f"own words of page {k} go here and on\n {notice}\nlast {k}" for k in range(24)] + [notice, None, "", "one\n\ntwo"]
    docs = table(spark, enumerate(texts))
    found = {x.doc_id: x for x in line_dedup.remove_boilerplate(docs).collect()}
    assert {x.row.doc_id: x.cleaned for x in line_dedup.clean_documents(docs, broadcast_lines=0).collect()} == {k: x.text for k, x in found.items()}
    for k, text in enumerate(texts):
        expected = f"own words of page {k} go here and on\nlast {k}" if k < 24 else "" if text == notice else text
        assert found[k].text == expected and found[k].n_chars == (None if expected is None else len(expected))


def test_pages_of_mostly_shared_lines_are_cleaned_and_copied_pages_stay(spark):
    notice = "\n".join(f"Notice {k} : all rights are reserved by the owners of this site ." for k in range(4))
    article = [" ".join(f"word{k}x{i}" for i in range(12)) for k in range(12)]
    copies = ["\n".join([*article[:k], article[k] + " edited", *article[k + 1:]]) for k in range(12)] + ["\n".join(article)] * 12
    pages = [f"page {k} has a longer text of its own , " * 12 + f"\n{notice}" for k in range(24)]
    found = {x.row.doc_id: x for x in line_dedup.clean_documents(table(spark, enumerate([*pages, *copies, f"own\n{notice}"]))).collect()}
    assert (found[48].cleaned, found[48].removed) == ("own", 4) and all(found[k].removed == 4 for k in range(24))
    assert [found[24 + k].cleaned for k in range(24)] == copies


@pytest.mark.parametrize("broadcast_lines", [0, 1000])
def test_lines_go_from_ten_sites_on_also_where_a_page_holds_nothing_else(spark, broadcast_lines):
    # Invented pages: line k stands on k sites, three times on each, and half of the pages hold no other line.
    rows = [(100 * k + 10 * s + r, f"notice number {k} of the owners" + (f"\nown text {k} {s} {r} which is longer than the notice" if r else ""), f"site {s}")
            for k in (8, 9, 10, 11, 12) for s in range(k) for r in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(site)
    expected = [(i, "\n".join(x for x in text.split("\n") if len(sites[x]) < 10)) for i, text, _ in rows]
    found = line_dedup.clean_documents(docs, broadcast_lines=broadcast_lines).select("row.doc_id", "cleaned").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_every_language_with_enough_labels_gets_cutoffs(spark):
    draw, rows = random.Random(9), []
    for lang, good in (("en", 900), ("de", 230), ("fr", 230), ("es", 60)):  # invented words, some drowned in symbols
        for k in range(good + 40):
            words = [f"{lang}{draw.randrange(5000)}" for _ in range(60)]
            rows.append((len(rows), " ".join(words if k < good else [w + "##$%" for w in words]), lang, int(k < good)))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality long")
    found = {x.doc_id: x.kept for x in quality_rules.rate_documents(made.drop("quality"), made.select("doc_id", "quality")).collect()}
    assert all(found[i] == (quality == 1 or lang == "es") for i, _, lang, quality in rows)


def test_severity_on_held_out_documents(spark):
    draw = random.Random(4)
    plain, rude = [f"w{k}" for k in range(300)], ["nasty", "vile", "horrid"]
    texts, toxic = [], []
    for k in range(900):
        hits = draw.choice((1, 3, 8)) if k % 4 == 0 else 0
        texts.append(" ".join(draw.sample(draw.choices(plain, k=50) + draw.choices(rude, k=hits), 50 + hits)))
        toxic.append(int(hits > 0))
    docs = table(spark, [*enumerate(texts), (None, None), (9999, "")])
    labels = spark.createDataFrame([(k, toxic[k]) for k in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic long")
    found = {x.doc_id: x for x in toxicity.grade_documents(docs, labels).collect()}
    assert np.mean([found[k].toxic == bool(toxic[k]) for k in range(600, 900)]) > 0.97
    assert not found[9999].toxic and found[None].severity < 0.5


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "1", "255", "0", "+", "+1 ", " ", "-", "(269)", "4111111111111111", "b.c", "x@y.z", "1.2.3.4", "é"])))
def test_pattern_spans_equal_plain_regular_expressions(parts):
    text = "".join(parts)
    digits = lambda x: re.sub("[^0-9]", "", x)
    luhn = lambda x: sum(sum(divmod((1 + i % 2) * int(c), 10)) for i, c in enumerate(reversed(x))) % 10 == 0
    plain = ((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15))
    expected = sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(plain) for m in re.finditer(pattern, text) if good(m[0]))
    assert [tuple(x) for x in pii.pattern_spans(text)] == expected


def test_personal_data_are_found_and_masked(spark):
    draw = random.Random(6)
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} or write to bob.{k}@mail.example.com today" for k in range(60)] + [f"release 4.0 of {k}" for k in range(60)]
    texts += [f"or {number()} at home", None, "", "nothing here"]
    docs = table(spark, enumerate(texts))
    found = {x.doc_id: x for x in pii.personal_data(docs).collect()}
    assert all(found[k].n_phone == found[k].n_email == 1 for k in range(60)) and all(found[k].spans == "" for k in range(60, 120))
    assert found[120].n_phone == 0 and found[120].spans == "phone:3:17"
    masked = {x.doc_id: x.text for x in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "call <phone> or write to <email> today" and masked[121] is None and masked[120] == "or <phone> at home"


@pytest.mark.parametrize("times", [1, 10, 1000])
@pytest.mark.parametrize("code", ["+1 ({}) 555-{}", "+1-{}-555-{}"])
def test_phone_numbers_without_country_code_are_found_in_any_amount(spark, times, code):
    # All numbers are made up.
    number = F.format_string(code.replace("{}", "%d"), 200 + F.col("id") % 700, 1000 + F.col("id") % 9000)
    bare = F.substring(number, 4, 20)
    docs = spark.range(66 * times).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 11 == 0, F.concat(F.lit("or "), bare, F.lit(" at home")))
                                          .otherwise(F.concat(F.lit("call "), number, F.lit(" today"))).alias("text"))
    dated = F.format_string("release %d.0 of 20%d-%d-%d", F.col("id") % 9, 10 + F.col("id") % 15, 10 + F.col("id") % 3, 10 + F.col("id") % 19)
    docs = docs.union(spark.range(66 * times).select("id", dated))
    field = pii.fit_field(docs)
    text = f"or {code.format(269, 1234)[3:]} at home"
    assert [tuple(x) for x in pii.find_spans(text, field)[1]] == [(3, 3, len(text) - 8)]
    assert pii.find_spans("release 4.0 of 2024-01-15", field)[1] == []
    listed = [code.format(200 + 7 * k, 1000 + 37 * k)[3:] for k in range(40)]
    assert [x.end - x.start for x in pii.find_spans("\n".join(listed), field)[1]] == [len(x) for x in listed]


def test_roles_come_back_from_transcripts(spark):
    draw, rows = random.Random(8), []
    for k in range(300):  # invented chat turns
        roles = ["user", "assistant"] * draw.randrange(1, 4)
        names = draw.choice(({"user": "User", "assistant": "Assistant"}, {"user": "Q", "assistant": "A"}))
        lines, states = [], []
        for role in roles:
            body = [" ".join(draw.choices(["sun", "rain", "wind"], k=5)) for _ in range(draw.randrange(1, 3))]
            lines += [f"{names[role]}: {body[0]}", *body[1:]]
            states += [chat_format.ROLES.index(role)] + [chat_format.ROLES.index(role) + 3] * (len(body) - 1)
        rows.append((k, "\n".join(lines), states, roles))
    made = spark.createDataFrame(rows, "conv_id long, text string, states array<long>, roles array<string>")
    model = chat_format.fit_model(made.where("conv_id < 200"))
    found = {x.conv_id: x for x in chat_format.format_transcripts(made.select("conv_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, "")], "conv_id long, text string")), model).collect()}
    assert np.mean([found[k].roles == rows[k][3] for k in range(200, 300)]) > 0.95
    assert found[-1].roles == found[-2].roles == [] and found[0].formatted.startswith("<|user|>\n")


def test_empty_tables_give_empty_results(spark, ranks):
    docs = table(spark, [(0, "a")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality long, toxic long")
    for result in (ngram_join.similar_groups(docs), exact_dedup.exact_duplicates(docs), sharding.shard_documents(docs),
                   byte_bpe.round_trip(docs, ranks), packing.pack_documents(docs, ranks), quality_rules.rate_documents(docs, labels),
                   quality_rules.keep_good_documents(docs, labels), line_dedup.remove_boilerplate(docs), toxicity.grade_documents(docs, labels),
                   pii.personal_data(docs), pii.mask_personal_data(docs), ngram_join.keep_one_of_each_group(docs)):
        assert result.count() == 0
