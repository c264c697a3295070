"""Corpus operators against brute force, round trips and labelled rows, on small made-up texts with odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken

from tripmart import session
from tripmart.llm import byte_pairs, exact_dedup, jaccard_join, main_text, nearest, packing, private_data, quality, sharding

# The extra columns have names that the operators also use inside.
SCHEMA = "doc_id bigint, text string, source string, id string, line int, block string"


@pytest.fixture(scope="module")
def ready(spark):
    return session.prepare(spark)


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None if n % 5 == 0 else f"s{n % 3}", "x", n, "b") for n, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


def test_shards_hold_the_mixture(ready):
    docs = table(ready, [f"text {i}" for i in range(399)] + [None], [*range(398), None, 5])
    rows = sharding.interleaved_shards(docs, 8, "doc_id", "source").collect()
    assert len(rows) == 400
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(50))
        assert all(abs(sum(r.source == s for r in own) - sum(r.source == s for r in rows) / 8) <= 1.5 for s in (None, "s0", "s1", "s2"))
    assert sharding.interleaved_shards(docs.limit(0), 8, "doc_id", "source").count() == 0


def test_shards_of_many_rows_have_their_starts(ready):
    rows = 400_000_000
    starts = ready.range(8).select(sharding.shard_start(sharding.F.col("id").cast("int"), rows, 8)).collect()
    assert [r[0] for r in starts] == [i * rows // 8 for i in range(8)]


def test_surrogates_are_consistent_distinct_and_of_the_same_type(ready):
    # Made-up personal data for the test.
    texts = [
        "Write to kim.lee@mail.example.com or call +1 (555) 010-0199.", "kim.lee@mail.example.com again, 555-010-0199 too", "Maria Keller and Ольга Петрова met.",
        'from 10.1.2.3 with password=abcdef1234567890 and 4111 1111 1111 1111', "nothing private, version 1.2", "", None, "Dr. Keller left.",
    ]
    new = {r.doc_id: r.text for r in private_data.replace_private_data(table(ready, texts), "key").collect()}
    assert [new[i] for i in (4, 5, 6)] == texts[4:7]
    email = re.search(r"\S+@example\.\w+", new[0]).group()
    assert new[1].startswith(email) and "kim.lee" not in new[0] + new[1]
    phone = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4})\.", new[0])
    assert "-".join(phone.groups()) in new[1] and "555-010-0199" not in new[1]
    given, surname = new[2].split()[:2]
    assert given in private_data.GIVEN_NAMES["latin", "female"] and given != "Maria" and new[7] == f"Dr. {surname} left."
    assert new[2].split()[3] in private_data.GIVEN_NAMES["cyrillic", "female"] and new[2].split()[4].endswith("ова")
    assert re.fullmatch(r"from \d+\.\d+\.\d+\.\d+ with password=[a-f0-9]{16} and \d{4} \d{4} \d{4} \d{4}", new[3]) and "10.1.2.3" not in new[3]


def test_whole_names_go_and_stay_the_same_person(ready):
    # Made-up people for the test.
    texts = [
        "John Smith met Mary Jones. Later Smith wrote to Jones, and John's letter came.", "Dr. John Smith and Maria Garcia Lopez spoke; Garcia left.",
        "Prof. Dr. Anna van der Berg, PETER O'BRIEN and Mr Smith-Jones.", "The Smith of the village.",
    ]
    new = {r.doc_id: r.text for r in private_data.replace_private_data(table(ready, texts), "key").collect()}
    for i in range(3):
        assert not re.search("John|Smith|Mary|Jones|Maria|Garcia|Lopez|Anna|Berg|PETER|BRIEN", new[i])
    john, smith, mary, jones = re.fullmatch(r"(\w+) (\w+) met (\w+) (\w+)\. Later \2 wrote to \4, and \1's letter came\.", new[0]).groups()
    assert john in private_data.GIVEN_NAMES["latin", "male"] and mary in private_data.GIVEN_NAMES["latin", "female"] and smith != jones
    assert re.fullmatch(rf"Dr\. {john} {smith} and \w+ (\w+) \w+ spoke; \1 left\.", new[1])
    assert re.fullmatch(r"Prof\. Dr\. \w+ van der \w+, [A-Z]+ [A-Z]+ and Mr \w+\.", new[2]) and new[3] == texts[3]


def test_many_addresses_keep_apart(ready):
    values = ready.range(3000).selectExpr("'name' AS kind", "concat('surname', id) AS value")
    attempts = private_data.surrogate_attempts(values, "key")
    drawn = attempts.select(private_data._surrogates(private_data.F.array(private_data.F.struct("kind", "value", "attempt")), "key")[0]["surrogate"].alias("s"))
    assert attempts.filter("attempt > 0").count() > 0 and drawn.distinct().count() == 3000


def test_packing_is_gapless_and_close_to_full(ready):
    rng = random.Random(3)
    counts: dict[int, int] = {}
    for length in [rng.randint(1, 100) for _ in range(5000)] + [100] * 40 + [34] * 301:
        counts[length] = counts.get(length, 0) + 1
    plan = packing.plan_sequences(counts, 100)
    filled: dict[int, list[tuple[int, int]]] = {}
    for (length, first, sequence, offset), after in zip(plan, [*plan[1:], (0, 0, 0, 0)]):
        stop = after[1] if after[0] == length else counts[length]
        for i in range(stop - first):
            filled.setdefault(sequence + i, []).append((offset, length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))] and sum(n for _, n in pieces) <= 100
    assert len(filled) <= 1.02 * sum(k * n for k, n in counts.items()) / 100 + 1
    texts = ["a b c", None, "", " ".join(made_up_words(1, 3000)), "a b c", "odd \t  spaces\n\n"]
    rows = packing.pack_documents(table(ready, texts, [1, 2, None, 4, 1, 6]), 64).collect()
    places: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    long = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 4)
    assert all(n == 64 for _, _, n in long[1:]) and [s for _, s, _ in long] == [sum(n for _, _, n in long[:i]) for i in range(len(long))]
    assert packing.pack_documents(table(ready, ["x"]).limit(0), 64).count() == 0


def test_byte_pairs_match_the_library(ready):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["It's  odd \t\n\n text, isn't it?", "日本語 ünï 123abc", "a" * 20_000, " x\ny \nz ", "<|endoftext|>", "", None, "same", "same"]
    for r in byte_pairs.encode_documents(table(ready, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text) and bytes(r.decoded) == text.encode()


@pytest.mark.parametrize("owner_rows", [exact_dedup.OWNER_ROWS, 1])
def test_exact_copies_against_brute_force(ready, monkeypatch, owner_rows):
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    texts = ["Same Text", "same text", "SAME TEXT", "Äpfel", "äpfel", None, "", "x" * 200_000, "x" * 200_000, "alone"]
    groups: dict[bytes, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_copies(table(ready, texts)).collect()} == want
    assert exact_dedup.exact_copies(table(ready, texts).limit(0)).count() == 0
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 30, 1000))
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, 30), len(values), 30) == values).all()


def test_near_duplicates_share_a_class(ready):
    base, far = made_up_words(7, 300), made_up_words(8, 300)
    close = [*base[:100], "other", *base[101:]]
    texts = [" ".join(base), " ".join(close), " ".join(base).upper(), " ".join(far), " ".join(base[:150] + far[:150]), None, "", "two words", "two words"]
    rows = {r.doc_id: r for r in jaccard_join.near_duplicate_classes(table(ready, texts)).collect()}
    assert [rows[i].class_id for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 7, 7]
    assert rows[0].class_size == 3 and rows[1].links == 1 and rows[3].links == 0
    assert jaccard_join.near_duplicate_classes(table(ready, texts).limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [4_000, 30])
def test_near_duplicates_within_one_template(ready, monkeypatch, bucket):
    monkeypatch.setattr(jaccard_join, "BUCKET", bucket)
    monkeypatch.setattr(jaccard_join, "BLOCK", 50)
    # Made-up letters that share most of their text; every second one is a closer variant of the one before.
    shared, texts = made_up_words(20, 340), []
    for i in range(60):
        own = [f"{w}{i}" for w in made_up_words(100 + i, 60)]
        texts += [" ".join(shared + own), " ".join(shared + own[:36] + [f"{w}x" for w in own[36:]])]
    sets = [set(jaccard_join.shingle_set(t).tolist()) for t in texts]
    alike = [[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert len(sets[0] & sets[2]) > 0.7 * len(sets[0] | sets[2]) and sum(map(sum, alike)) == 120
    rows = {r.doc_id: r for r in jaccard_join.near_duplicate_classes(table(ready, texts)).collect()}
    assert [(rows[i].class_id, rows[i].links) for i in range(120)] == [(i - i % 2, 1) for i in range(120)]


def test_quality_on_held_out_documents(ready, sf001):
    scored = quality.run_quality_scores(ready, sf001)
    labels = session.read_table(ready, sf001, "labels")
    held_out = scored.filter("held_out").join(labels, "doc_id").toPandas()
    assert scored.count() == session.read_table(ready, sf001, "documents").count()
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.97
    model = quality.train_quality(table(ready, ["a", None]), labels.limit(0))
    assert [r[0] for r in table(ready, ["a", None]).select(quality.quality_score("text", model)).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("lane_rows", [nearest.LANE_ROWS, 3])
def test_search_against_brute_force(ready, monkeypatch, lane_rows):
    monkeypatch.setattr(nearest, "LANE_ROWS", lane_rows)
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in np.round(rng.normal(size=(60, 6)), 2)] + [[1.0] * 6] * 5 + [None, [float("nan")] * 6, [None] * 6]
    found = nearest.top_inner_products(ready.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>"), "vec_id % 10 = 0", 3).collect()
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, v in enumerate(vectors[:65])}
    for query in range(0, 65, 10):
        want = sorted((-int(whole[query] @ x), i) for i, x in whole.items() if i != query)[:3]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == want
    assert nearest.top_inner_products(ready.createDataFrame([], "vec_id bigint, embedding array<float>"), "vec_id = 0", 3).count() == 0


def test_main_text_leaves_the_rest_of_the_page():
    # A made-up page with everything that is not main text.
    page = (
        "<title>t</title><header><p>Site name</p></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><aside><p>Most read</p></aside>"
        "<main><h1>Tea &amp; cake</h1><p>First  part<br>goes on.</p><script>var a='<p>no</p>'</script><p>Short.</p><form>Sign up<input></form>"
        "<p>The last part has a <a href=x>link</a> and some more words.</p></main><div id=comments><p>Great article!</p></div><footer>&copy; us</footer>"
    )
    assert main_text.extract_main_text(page) == "Tea & cake First part goes on. Short. The last part has a link and some more words."
    assert [main_text.extract_main_text(p) for p in (None, "", "<nav>x", "<!-- a")] == [""] * 4


def test_main_text_survives_layout_names():
    # Made-up pages whose layout names look like those of menus and adverts.
    long = [" ".join(made_up_words(seed, 50)) for seed in (1, 2, 3)]
    body = "".join(f"<p>{p}</p>" for p in long)
    for name in ("site has-sidebar", "no-sidebar", "sidebar", "widget"):
        assert main_text.extract_main_text(f"<div class='{name}'><article><h1>Tea and cake</h1>{body}</article></div>") == " ".join(["Tea and cake", *long])
        assert main_text.extract_main_text(f"<nav><a href=/>Home</a></nav><div class='{name}'>{body}</div>") == " ".join(long)
    page = f"<article><header class='entry-header'><h1>Tea and cake</h1></header>{body}<section id='related-work'><h2>Related work</h2><p>{long[0]}</p></section></article>"
    assert main_text.extract_main_text(page) == " ".join(["Tea and cake", *long, "Related work", long[0]])
    rest = f"<div class='ad'>Buy more tea now.</div><div class='comments'><article><p>{long[0]}</p><p>{long[1]}</p></article></div><div class='share-buttons'>Share this</div>"
    assert main_text.extract_main_text(f"<main>{body}{rest}</main>") == " ".join(long)


def test_main_text_of_common_page_layouts():
    # Made-up pages: everything in a form, links that are never closed, scripts without spaces, an article named after its comments.
    long = [" ".join(made_up_words(seed, 50)) for seed in (1, 2, 3)]
    body = "".join(f"<p>{p}</p>" for p in long)
    article = f"<article><h1>Tea and cake</h1>{body}</article>"
    comments = f"<div class='comments'><article><p>{long[0]}</p><p>{long[1]}</p></article></div>"
    whole = " ".join(["Tea and cake", *long])
    assert main_text.extract_main_text(f"<body><form action=/page>{article}{comments}</form></body>") == whole
    assert main_text.extract_main_text(f"<body><a name=top><div>{body}</div></body>") == " ".join(long)
    assert main_text.extract_main_text(f"<body><a href=#end>To the end<div>{body}</div></body>").endswith(" ".join(long))
    assert main_text.extract_main_text(f"<body><div class='post comments'>{article}</div></body>") == whole
    for paragraph in ("我们今天在公园里喝茶吃蛋糕然后走路回家天气很好" * 5, "วันนี้เราดื่มชาและกินเค้กในสวนสาธารณะ" * 8):
        page = f"<body><nav><a href=/>x</a></nav><div><p>{paragraph}</p><p>{paragraph}。</p></div></body>"
        assert main_text.extract_main_text(page) == f"{paragraph} {paragraph}。"


def test_words_are_encoded_again_only_when_long_unseen():
    from tripmart.llm.words import WordEncoder

    asked = []

    def encode(text):
        asked.append(text)
        return list(text.encode())

    encoder = WordEncoder(encode, limit=8)
    texts = [f"a often w{i} often" for i in range(50)]
    for text in texts:
        assert encoder.ids(text) == np.array(list(text.encode()), "<u4").tobytes()
    assert asked.count(" often") == asked.count("a") == 1


def test_the_surrogate_key_is_set_or_random(spark):
    assert private_data.surrogate_key(spark) != private_data.surrogate_key(spark)
    spark.conf.set(private_data.KEY_SETTING, "made up for this test")
    try:
        assert private_data.surrogate_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(private_data.KEY_SETTING)
