"""Text operators on small tables, among them nulls, empty texts, repeated rows and other columns."""

import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripyard.llm import byte_pairs, languages, licences, mixing, quality, secrets, toxicity
from tripyard.llm.near_duplicates import band_plan, likely_links, near_duplicates, parity_sketches

WORDS = [f"w{i}" for i in range(400)]
# Made-up credentials for the tests.
ACCESS_KEY, HEX_KEY = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
OPAQUE_KEY = "madeUp/Key+4Tests" * 2 + "Only12"
# The split pattern as published with the rank files.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, rows):
    """Documents with a column whose name some operators use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, target string")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, bool(words)))}


@pytest.mark.parametrize("percent", [50, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "one", "two words", "two words"]
    for _ in range(6):
        base = list(rng.choice(WORDS, 120))
        for edits in (0, 0, 1, 2, 3, 5, 9, 30):
            copy = base.copy()
            for at in rng.integers(0, 120, edits):
                copy[at] = "edit"
            texts.append(" ".join(copy))
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, rows), width=3, percent=percent).collect()}
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def sketched(sets):
    hashes = np.concatenate([np.sort(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    return sizes, parity_sketches(hashes, np.concatenate([[0], np.cumsum(sizes)]))


@pytest.mark.parametrize("size", [12, 300, 6000])
def test_chain_of_half_alike_texts_is_ruled_out_by_sketches(size):
    pool = np.random.default_rng(3).integers(0, 1 << 63, size * 12, dtype=np.uint64) * np.uint64(2)
    chain = [pool[at : at + size] for at in range(0, size * 10, size // 3)]
    assert likely_links(*sketched(chain), 80) == []


@pytest.mark.parametrize("size", [20, 300, 6000])
def test_sketches_keep_every_similar_pair_connected(size):
    rng, sets = np.random.default_rng(4), []
    for _ in range(5):
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for _ in range(30):  # any two of a family share at least 80 % of their union
            changed = common.copy()
            at = rng.integers(0, size, size // 20)
            changed[at] = rng.integers(0, 1 << 63, len(at), dtype=np.uint64) * np.uint64(2)
            sets.append(changed)
    order = rng.permutation(len(sets))
    group = np.arange(len(sets))
    for a, b in likely_links(*sketched([sets[i] for i in order]), 80):
        group[group == group[a]] = group[b]
    families = {frozenset(order[group == g] // 30) for g in group}
    assert families == {frozenset([f]) for f in range(5)} and len(set(group)) == 5


@pytest.mark.parametrize("percent", [20, 50, 80, 85, 95])
def test_bands_find_pairs_at_the_threshold(percent):
    bands, values = band_plan(percent)
    assert (1 - (percent / 100) ** values) ** bands <= 1e-4


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.read(byte_pairs.vocabulary_path())


def test_byte_pairs_equal_the_public_tokenizer(vocabulary):
    public = tiktoken.Encoding("public", pat_str=PUBLISHED, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = ["", "it's 12345 ½ <|endoftext|>", "a" * 20_000, "中文 éà\x85 \xa0x", "\x1c \x1d\t\r\n  b ", "🙂🙂\x00", "qzx" * 900, "They'LL  we'll"]
    texts.append("don't  stop\n\n 12 é. " * 12_000)  # is worked on in several stretches
    for text in texts:
        ids = vocabulary.encode(text)
        assert ids.tolist() == public.encode_ordinary(text)
        assert vocabulary.decode(ids).tobytes() == text.encode()


def test_perfect_hash_gives_every_token_its_own_slot(vocabulary):
    assert sorted(map(vocabulary.hash.slot, vocabulary.ranks)) == list(range(len(vocabulary.ranks)))
    assert vocabulary.whole(b"no such token in it") is None


def test_byte_pairs_as_columns(spark, vocabulary):
    docs = documents(spark, [(1, "hello there", "s"), (2, None, "s"), (3, "", None)])
    shared = spark.sparkContext.broadcast(vocabulary)
    rows = byte_pairs.decode(byte_pairs.encode(docs, shared), shared).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in rows] == [b"hello there", b"", b""]
    assert [len(r.token_ids) for r in rows] == [2, 0, 0]
    assert byte_pairs.encode_and_decode(docs, shared).orderBy("doc_id").collect() == rows


def test_certain_secrets_have_exact_places():
    text = f"é Token = '{HEX_KEY}' {ACCESS_KEY} passwd:short password=longenough1"
    certain, _ = secrets.secret_spans(text)
    assert [(k, text[a:b]) for a, b, k in certain] == [
        ("assign", f"Token = '{HEX_KEY}"), ("hex", HEX_KEY), ("access", ACCESS_KEY), ("assign", "password=longenough1"),
    ]


def test_weak_parts_count_only_together():
    login, place = "user: somebody", "postgres://db.internal/main"
    assert secrets.secret_spans(login)[1] == [] and secrets.secret_spans(place)[1] == []
    together = f"{login}\n{place}\npassword = longenough1"
    assert {k for _, _, k in secrets.secret_spans(together)[1]} == {"login", "endpoint"}
    assert secrets.secret_spans(f"{login}\n\npassword = longenough1")[1] == []


@pytest.mark.parametrize("equals", ["=", " = ", "='", '="', ' = "'])
def test_settings_in_env_files_are_parts(equals):
    def found(*settings):
        end = equals.strip(" =")
        text = "\n".join(f"{name}{equals}{value}{end}" for name, value in settings)
        return [(k, text[a:b]) for a, b, k in secrets.secret_spans(text)[1]]

    assert found(("AWS_ACCESS_KEY_ID", ACCESS_KEY), ("AWS_SECRET_ACCESS_KEY", OPAQUE_KEY)) == [("opaque", OPAQUE_KEY)]
    assert found(("DB_USER", "somebody"), ("DB_PASSWORD", "longenough1")) == [("login", f"USER{equals}somebody")]
    assert {k for k, _ in found(("aws_access_key_id", "somebody"), ("signing", OPAQUE_KEY))} == {"login", "opaque"}


def test_address_with_a_long_parameter_is_no_secret_by_itself():
    link = f"https://example.org/watch?list={OPAQUE_KEY}"
    assert secrets.secret_spans(f"{link}\n{link}")[1] == []
    assert {k for _, _, k in secrets.secret_spans(f"{link}&user=somebody")[1]} == {"login", "parameter"}


def test_masking_leaves_other_rows_alone(spark):
    docs = documents(spark, [(1, f"a {ACCESS_KEY} b", "s"), (2, "plain", "s"), (3, None, "s")])
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["a [secret] b", "plain", None]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["word"] * (1 + i % 17)), f"s{i % 4}") for i in range(1200)] + [(None, None, None), (5000, "", "s0")]
    docs = documents(spark, rows)
    planned = mixing.plan_mix(docs.drop("target")).collect()
    assert len(planned) == len(rows) and max(len(r.shards) for r in planned) <= 3
    for source in {r.source for r in planned}:
        mine = [r for r in planned if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.size * len(r.shards) for r in mine) - mine[0].target) <= 17
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in planned)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs).collect()))


def targets_of(spark, sizes):
    rows = [(s, n) for s, n in sizes.items()]
    return {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long").repartition(3)).collect()}


def test_targets_share_what_small_sources_cannot_take(spark):
    shares = targets_of(spark, {"a": 100, "b": 100, "c": 1, None: 0})
    assert shares["c"] == 3 and shares[None] == 0
    assert sum(shares.values()) == pytest.approx(201) and shares["b"] == pytest.approx(2 * shares["a"])


def test_targets_equal_sharing_source_by_source(spark):
    rng = np.random.default_rng(9)
    sizes = {f"{i}-é" if i % 3 else f"Z{i}": int(n) for i, n in enumerate(2 ** rng.uniform(0, 20, 300))} | {None: 50, "": 7}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, free, left = {}, set(order), sum(sizes.values())
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if each * weight[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] if s in full else each * weight[s] for s in (full or free)}
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    assert targets_of(spark, sizes) == pytest.approx(want)


def test_many_sources_are_mixed(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_SOURCES", 500)
    docs = spark.range(60_000).selectExpr("id AS doc_id", "repeat('w ', int(id % 5) + 1) AS text", "concat('s', id % 3000) AS source")
    planned = mixing.plan_mix(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max("target").alias("target"), F.max(F.array_max("shards")).alias("last")
    )
    assert planned.where("abs(taken - target) > 3").count() == 0 and planned.agg(F.max("last")).first()[0] == 63


def test_splitting_tree_gives_out_every_block_once():
    quotas, shares = np.array([10, 0, 2050]), np.array([257, 258] * 4)
    given = np.zeros((3, 8), int)
    for at, blocks, shard in mixing.split_quotas(quotas, shares, np.random.default_rng(1)):
        given[at, shard] = blocks
    assert given.sum(1).tolist() == quotas.tolist() and given.sum(0).tolist() == shares.tolist()


def test_toxic_passage_in_a_long_text_is_found():
    rng = np.random.default_rng(1)
    plain = lambda n: " ".join(rng.choice(["stone", "river", "walking", "under", "yellow", "table", "reading"], n))
    texts = [plain(80) + (" awful gobblewit here " if i % 2 else " ") + plain(80) for i in range(200)]
    model = toxicity.fit(pa.array(texts), np.arange(200) % 2)
    scores = model.scores(pa.array([plain(3000) + " gobblewitt " + plain(3000), plain(6000), "", None]))
    assert scores[0] >= 0.5 and (scores[1:] < 0.5).all()


def test_quality_prefers_prose_to_debris():
    good = [f"This is the {w} sentence. It reads well, and it ends." for w in WORDS[:100]]
    poor = [f"{w}$$$ %%{w}%% |||| {w}!!" for w in WORDS[:100]]
    model = quality.fit(pa.array(good + poor), np.repeat([1, 0], 100), 0.5)
    scores = model.scores(pa.array(["Here is another sentence, which also reads well.", "zz$$$ %%yy%% |||| xx!!", "", None]))
    assert scores[0] >= 0.3 > scores[1] and ((scores >= 0) & (scores <= 1)).all()


def test_quality_learns_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUP", 1000)  # several groups, and a rare label
    monkeypatch.setattr(quality, "PAIRS", 2000)
    seen = spark.sparkContext.accumulator(0)
    of_texts = quality.features

    def counted(texts):
        seen.add(len(texts))
        return of_texts(texts)

    monkeypatch.setattr(quality, "features", counted)
    good = [f"This is sentence {i}. It reads well, and it ends." for i in range(7000)]
    poor = [f"w{i}$$$ %%{i}%% |||| {i}!!" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + poor + ["unlabelled", None])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 7000)) for i in range(7040)] + [(7040, None)], "doc_id long, label int")
    model = quality.learn(docs, labels)
    assert seen.value == 7042
    scores = model.scores(pa.array(good + poor))
    assert (scores[:7000] >= 0.3).all() and (scores[7000:] < 0.3).all()
    one_label = quality.learn(docs, labels.where("label = 1"))
    assert (one_label.scores(pa.array(["a text", None])) >= 0.3).all()


def test_language_of_each_text(spark):
    english, german = "the house and the garden with a tree", "das Haus und der Garten mit einem Baum"
    model = languages.fit(pa.array([english, german] * 5), ["en", "de"] * 5)
    docs = documents(spark, [(1, "the garden and a house", "s"), (2, "der Baum und das Haus", "s"), (3, "123 !", "s"), (4, None, "s")])
    rows = languages.predict_language(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und"] and [r.rejected for r in rows[2:]] == [True, True]


def test_licence_notices_by_family(spark):
    rows = [(i, " ".join(WORDS[i : i + 9]), "s") for i in range(60)]
    rows += [(100, "Some text.\nReleased under the MIT License.\nMore text.", "s"), (101, "licensed under CC BY-NC 4.0", "s"), (102, None, "s"), (103, "", "s")]
    found = {(r.doc_id, r.line, r.family) for r in licences.find_licences(documents(spark, rows)).collect()}
    assert found == {(100, 1, "MIT"), (101, 0, "CC-BY-NC-4.0")}


def test_weak_parts_are_linked_by_their_nearest_ends():
    """Made-up credentials, some very long, against a comparison of every pair of parts."""
    long_value = "token=" + "aB3" * 270
    cases = [long_value + " user=somebody", "user=somebody " + long_value, long_value + " " * 401 + "user=somebody",
             "user=somebody\n\n" + long_value]
    rng = np.random.default_rng(3)
    pieces = ["user=somebody", OPAQUE_KEY, ACCESS_KEY, HEX_KEY, "https://host.example/path", long_value, "word " * 30, "\n\n", " " * 150]
    cases += [" ".join(rng.choice(pieces, 12)) for _ in range(300)]
    for text in cases:
        certain, linked = secrets.secret_spans(text)
        weak = [(*m.span(), "login") for m in secrets.LOGIN.finditer(text)]
        weak = [s for s in weak if not any(a < s[1] and s[0] < b for a, b, _ in certain)]
        scope = lambda s: len(re.findall(r"\n[ \t\r]*\n", text[: s[0] + 1]))
        opaque = [(*m.span(), "opaque") for m in secrets.OPAQUE.finditer(text)]
        others = certain + [s for s in opaque if not any(a < s[1] and s[0] < b for a, b, _ in certain)]
        near = lambda s, o: scope(s) == scope(o) and o[0] <= s[1] + secrets.REACH and o[1] >= s[0] - secrets.REACH
        want = [s for s in weak if any(near(s, o) and o[2] in secrets.COMPLEMENTS["login"] for o in others)]
        assert [s for s in linked if s[2] == "login"] == want
    assert secrets.secret_spans(cases[0])[1] and not secrets.secret_spans(cases[2])[1]


def test_everyday_sentences_are_no_licences(spark):
    plain = ["All seats are reserved.", "The film was released under the title Home."]
    other = ["Licensed under the EUPL.", "Distributed under the Boost Software License"]
    found = licences.find_licences(documents(spark, [(i, t, "s") for i, t in enumerate(plain + other)])).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(2, "unknown"), (3, "unknown")]


def test_wrapped_licence_headers_are_one_notice(spark):
    rows = [(i, " ".join(WORDS[i : i + 9]), "s") for i in range(60)]
    expected = set()
    for family in ("MIT", "BSD-3-Clause", "GPL-3.0"):
        for width, mark in ((50, ""), (72, "# "), (80, " * ")):
            lines = [mark + line for line in textwrap.wrap(" ".join(licences.HEADERS[family].split()), width)]
            expected.add((len(rows), 2, family))
            rows.append((len(rows), "\n".join(["Some text", mark, *lines[:3], mark, *lines[3:], "More text"]), "s"))
    found = licences.find_licences(documents(spark, rows)).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.line, r.family) for r in found} == expected


def test_lines_of_different_notices_stay_apart(spark):
    text = "The terms of\nReleased under the MIT License\nReleased under the MIT License\nLicensed under CC BY 4.0\nthe other parts"
    rows = [(i, " ".join(WORDS[i : i + 9]), "s") for i in range(60)] + [(100, text, "s")]
    found = sorted((r.line, r.family) for r in licences.find_licences(documents(spark, rows)).collect())
    assert found == [(1, "MIT"), (2, "MIT"), (3, "CC-BY-4.0")]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, []).limit(0)
    assert near_duplicates(docs).count() == 0 and mixing.mix(docs).count() == 0
    assert secrets.find_secrets(docs).count() == 0 and languages.predict_language(docs, None).count() == 0
