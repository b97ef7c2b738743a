"""The training-text operators against brute force, round trips and held-out rows, with odd rows among small inputs."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlens.llm import chat_windows, exact_copies, mixing, near_duplicates, packing, private_data, quality_rules, queries, repeated_passages
from trafficlens.llm import token_counts, toxicity
from trafficlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random prose, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(6)]
    found = [*base, base[0], base[0], base[1]]
    for text in base[:4]:
        for edits in (1, 2, 3, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            found.append(" ".join(words))
    passage = prose(rng, 30)
    found += [f"{prose(rng, 15)} {passage} {prose(rng, 9)}" for _ in range(5)]
    found += [None, "", "  \n\t ", "one two", "One two", "a " * 40, "x" * 50_000, "é ü \x1c ß z", prose(rng, 20_000, 10**6)]
    order = list(range(len(found)))
    rng.shuffle(order)
    return {10 * i + 3: found[k] for i, k in enumerate(order)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, "taken") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_components_follow_long_paths(spark):
    links = [(i, i + 1) for i in range(40) if i != 20] + [(7, 7), (100, 50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(41)} | {100: 50, 50: 50}


def test_components_keep_size_estimates_small(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000  # 201 short rows
    assert found.where("root = 0").count() == found.count() == 201


def test_exact_copies(spark, docs, texts, none):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    for limit in (500_000, 0):  # 0: as if too many keys were shared to broadcast them
        got = exact_copies.mark_copies(docs, max_broadcast_keys=limit).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(texts)
    assert exact_copies.drop_copies(docs).count() == len(groups)
    repeated = spark.createDataFrame([(None, "a"), (None, "a"), (4, "a"), (4, "a")], "doc_id long, text string")
    assert [(r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(repeated).orderBy("doc_id").collect()] == (
        [(4, 4, False)] * 2 + [(4, 4, True)] * 2)
    assert exact_copies.drop_copies(none).columns == none.columns and exact_copies.mark_copies(none).count() == 0


def test_null_and_repeated_ids_cost_no_other_text(spark):
    long = [prose(random.Random(i), 60) for i in range(5)]
    near = long[0] + " end"
    rows = [(None, long[0]), (7, long[0]), (None, long[1]), (None, long[2]), (None, long[2]), (4, long[3]), (4, long[3]), (4, long[4]), (5, long[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = exact_copies.drop_copies(docs)
    want = {(7, long[0]), (None, long[1]), (None, long[2]), (4, long[3]), (5, long[4])}
    assert left.columns == docs.columns and left.count() == 5 and {tuple(r) for r in left.collect()} == want
    more = spark.createDataFrame([*rows, (4, near)], docs.schema)
    left = near_duplicates.drop_near_duplicates(more)
    assert left.columns == docs.columns and left.count() == 5 and {tuple(r) for r in left.collect()} == want


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(docs, texts, none, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, percent, block_shingles=300).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 300).astype(np.uint64)
    b = np.concatenate([a[:200], rng.integers(0, 2**63, 100).astype(np.uint64)])
    same = np.mean([(near_duplicates.similarity_sketch(a ^ x) == near_duplicates.similarity_sketch(b ^ x)).mean()
                    for x in rng.integers(0, 2**63, 40).astype(np.uint64)])
    assert abs(same - 0.5) < 0.03
    assert near_duplicates.similarity_sketch(a[:1]).max() < np.iinfo(np.uint64).max  # one element fills every coordinate


def test_repeated_passages_match_brute_force(docs, texts, none):
    first = {}
    for i in sorted(texts):
        w = words_of(texts[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, t in texts.items():
        w = words_of(t)
        stays = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                stays[k:k + 13] = [False] * 13
        want[i] = (len(w), len(w) - sum(stays), b" ".join(x for x, s in zip(w, stays) if s).decode())
    left = repeated_passages.remove_repeated_passages(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in left.collect()} == want
    assert sum(w[1] for w in want.values()) > 500
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_token_counts_equal_encoding_whole_texts(docs, texts, none):
    file = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    got = token_counts.count_tokens(docs, file, chunk_chars=3_000, overlap_chars=40)
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert token_counts.count_tokens(none, file).count() == 0
    starts, rng = token_counts.token_starts(whole), random.Random(2)
    for _ in range(60):  # made-up runs of letters, marks, control strings and few blanks
        text = "".join(rng.choices(["ab", "É", "'s ", "1", "!!", "<|endoftext|>", "́", "q" * 30, " ", "\n"], k=200))
        assert token_counts.count_in_chunks(text, starts, 150, 12) == len(starts(text))


def test_packing_round_trip(docs, texts, none):
    file = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    rows = packing.pack_documents(docs, file, end_id=2, size=256, rows_per_group=7).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 256 or r.piece == 0
    assert max(ends.values()) <= 256 and sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert len(ends) <= -(-sum(map(len, ids.values())) // 256) + 4
    assert packing.pack_documents(none, file, end_id=2).count() == 0


def test_plans_use_every_piece_once_and_beat_first_fit():
    rng = np.random.default_rng(1)
    for high in (20, 40, 64):
        counts = {int(k): int(n) for k, n in zip(range(1, high + 1), rng.integers(0, 40, high)) if n}
        plan, used = packing.plan_sequences(counts, 64), {}
        for n, lengths in plan:
            assert n > 0 and sum(lengths) <= 64
            for k in lengths:
                used[k] = used.get(k, 0) + n
        assert used == counts
        room = []
        for k in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
            fitting = next((i for i, r in enumerate(room) if r >= k), None)
            if fitting is None:
                room.append(64 - k)
            else:
                room[fitting] -= k
        assert sum(n for n, _ in plan) <= len(room)


def test_gaps_are_closed_exactly_whenever_pieces_allow():
    rng = np.random.default_rng(4)
    for _ in range(300):
        free, held = rng.integers(0, 3, 21) * rng.integers(0, 2, 21), int(rng.integers(0, 5))
        free[0], gap = 0, int(rng.integers(1, 21))
        pieces = [k for k in range(1, 21) for _ in range(free[k])]
        sums = {n: {c for c in combinations(pieces, n) if sum(c) == gap and (n == 1 or min(c) >= held)} for n in (1, 2, 3)}
        found = packing.exact_complement(free, gap, held)
        assert sum(map(free.item, range(21))) == len(pieces)
        assert tuple(sorted(found)) in next((s for s in sums.values() if s), {()})


def test_quality_ledger(docs, texts, none):
    def repeated(words):
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        return len({k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)})

    short = {i: t for i, t in texts.items() if len(t or "") < 5_000}
    ledger = quality_rules.build_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert all(rows[i].n_repeat_words == repeated(words_of(t)) and rows[i].n_words == len(words_of(t)) for i, t in short.items())
    assert all(rows[i].word_chars == len(re.sub(r"[ \t-\r]", "", t or "")) for i, t in short.items())
    base = quality_rules.rule_mask(quality_rules.POLICIES["base"])
    report = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality_rules.ablation(ledger, "base").collect()}
    assert report["too_short"] == (sum(r.failures & 1 for r in rows.values()), sum(r.failures & base == 1 for r in rows.values()))
    assert quality_rules.build_ledger(none).count() == 0


def test_toxicity_learns_stems_in_long_texts(spark, none):
    rng, rows, labels = random.Random(9), [], []
    for i in range(900):  # "grumm..." stands in for abuse
        words = prose(rng, rng.randrange(5, 120), 3_000).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = f"grumm{rng.choice('abcdefgh')}{rng.choice('xyz')}"
        rows.append((i, " ".join(words), "en", None, None))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (901, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([*labels, (None, 1), (901, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, usable=F.col("doc_id") % 3 != 0)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i in range(900) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in held_out]) > 0.95
    assert 0 <= scores[901] < 0.3 and toxicity.score_toxicity(none, model).count() == 0
    untrained = toxicity.fit_toxicity(none, labels, usable=F.lit(True))
    assert toxicity.score_toxicity(docs, untrained).count() == 901


def test_toxicity_learns_from_every_labelled_row(spark):
    rng = random.Random(5)
    # In hash order the rows with "grumm" come last, so no sample by that order would show them.
    ids = [r.id for r in spark.range(10_000).orderBy(F.xxhash64("id"), "id").collect()]
    rows = []
    for place, i in enumerate(ids):  # "blarg" and "grumm" stand in for abuse
        toxic = i % 3 == 0
        rows.append((i, f"{prose(rng, 6, 500)} {('grumm' if place >= 8_500 else 'blarg') if toxic else 'plain'} {prose(rng, 3, 500)}", "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), usable=F.lit(True))
    new = spark.createDataFrame([(i, f"{prose(rng, 6, 500)} {w}") for i, w in enumerate(["grumm", "blarg", "plain"] * 20)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(new, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 < 2) for i in scores)


def test_private_data_matches_plain_patterns(spark, none):
    rng = random.Random(4)  # addresses, numbers and keys below are made up for the test
    bits = ["a.b@c.d-e.fg", "x@y", "@", ".", "1.2.3.4.5.6.7.8", "256.1.1.1", "010.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", " ",
            "+1 (415) 555-2671", "+12", "+", "-", "é", "\x01", "\n", "9" * 30, "token = \"" + "0123456789abcdef" * 3 + "\"", "word "]
    texts = {i: "".join(rng.choices(bits, k=rng.randrange(12))) for i in range(400)} | {400: None, 401: "a" * 200_000, 402: "7" * 100_000}

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def spans(text):
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                              ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in m.group().split(".")),
                        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                    yield kind, m.start(), m.end()

    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    for i in range(401):
        assert [tuple(s) for s in rows[i].base] == list(spans(texts[i] or "")), texts[i]
    assert rows[401].base == rows[402].base == [] and any(r.secrets for r in rows.values())
    assert private_data.find_private_data(none).count() == 0


def test_short_grouped_and_punctuated_secrets_after_their_word(spark):
    secrets = ["passport: C01X00T47", "password: x7Kp2q9Z", "iban: DE89 3704 0044 0532 0130 00", "key: ab1-Cd2_eF3/gH4+iJ5"]  # made up for the test
    rows = [(i, f"see {secrets[i % 4]}, thanks") if i % 2 == 0 or i % 4 in (1, 3) and i < 200 else (i, f"order {10**12 + i} came") for i in range(400)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.secrets] for r in found}
    assert got == {i: [t[4:-8].split(": ")[1]] if t.startswith("see") else [] for i, t in rows}


def test_conversations_round_trip_within_the_budget(spark):
    rng = random.Random(8)  # made-up turns, some with the template's own control strings
    odd = ["", None, "\\", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<", "a\nb\n", "\\\\<||>"]
    rows = []
    for conv in [None, *range(30)]:
        for turn in range(rng.randrange(1, 25)):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant", None])
            rows.append((conv, turn, role, rng.choice(odd) if rng.random() < 0.4 else prose(rng, rng.randrange(60))))
    turns = spark.createDataFrame([*rows, rows[-1]], "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=200, history=60)
    talks = {}
    for conv, turn, role, text in sorted([*rows, rows[-1]], key=lambda r: (r[0] is not None, r[0], r[1], r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    for r in chat_windows.read_conversations(windows).collect():
        talk = talks.pop(r.conv_id)
        assert (r.n_turns, r.turns) == (len(talk), "".join(f"{a}\n{b}\n" for a, b in talk))
        assert r.loss == "".join(b for a, b in talk if a == "assistant")
    assert not talks
    assert all(len(r.text.encode()) <= 4 * 200 or r.n_turns == 1 for r in windows.collect())
    assert chat_windows.conversation_digests(turns.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0
    one = chat_windows.conversation_digests(turns.where("conv_id = 3"), tokenizer_file("byte_bpe_50k.json")).first()
    assert len(one.turns_sha256) == len(hashlib.sha256(b"").hexdigest())


def test_windows_never_have_more_real_tokens_than_the_budget(spark):
    file, rng, rows = tokenizer_file("byte_bpe_50k.json"), random.Random(6), []
    bits = ["the", " the", " of", "qu", "xk", "'s", "'ll", " ", "\n", "é", "漢", "12", "<|", "Th", *"etaoinshrdz"]
    for conv in range(60):  # made-up turns of letters that merge badly, some nearly as long as the budget
        for turn in range(8):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(rng.choices(bits, k=rng.choice([5, 40, 150, 230])))))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=400, history=100, tokens=chat_windows.most_tokens(F.col("piece"), file))
    windows = windows.withColumn("most", chat_windows.most_tokens(F.col("text"), file)).collect()
    whole = Tokenizer.from_file(file)
    real = [len(whole.encode(r.text, add_special_tokens=False).ids) for r in windows]
    assert all(n <= r.most for n, r in zip(real, windows))
    assert all(r.most <= 400 or r.n_turns == 1 and r.n_repeated == 0 for r in windows)
    assert any(r.n_repeated for r in windows) and sum(n <= 400 for n in real) > 0.9 * len(real)


def test_history_has_all_last_turns_that_fit_its_share(spark):
    turns = spark.createDataFrame([(1, i, "user", "x") for i in range(40)], "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=20, history=5, tokens=F.lit(1)).orderBy("window").collect()
    assert [r.n_repeated for r in windows] == [0, 5, 5] and [r.n_turns for r in windows] == [15, 15, 10]


def test_mixing_meets_its_targets(spark, none):
    rows = [(i, "word " * 40, "en" if i % 5 else "de", "big" if i % 3 else "small", None) for i in range(6_000)]
    docs = spark.createDataFrame([*rows, (6_000, None, None, None, None)], SCHEMA)
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    mixed = mixing.mix_documents(docs, margins, share=0.4, targets={"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}})
    for margin, want in (("source", {"big": 0.5, "small": 0.5}), ("lang", {"en": 0.6, "de": 0.4})):
        kept = {r[0]: r[1] for r in mixed.where("text IS NOT NULL").groupBy(margin).agg(F.sum("probability")).collect()}
        assert {k: round(v / sum(kept.values()), 2) for k, v in kept.items()} == want or max(
            abs(v / sum(kept.values()) - want[k]) for k, v in kept.items()) < 0.02
        assert abs(sum(kept.values()) - 2_400) < 60
    assert mixed.count() == 6_001 and abs(mixed.where("sampled").count() - 2_400) < 150
    assert mixing.mix_documents(none, margins).count() == 0


def test_mixture_weighs_documents_by_real_tokens(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = {r.doc_id: r.n_tokens for r in queries.mixture_of_documents(spark, scratch).collect()}
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_long_texts_take_linear_time(spark):
    """Made-up extremes: a million characters without a blank, and a text of 50,000 e-mail addresses."""
    rng = random.Random(6)
    solid = "".join(rng.choice("abcdefgh1,") for _ in range(1_000_000))
    tokenizer, _ = token_counts._loaded(open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read())
    calls = []

    def starts(text):
        calls.append(len(text))
        return token_counts.token_starts(tokenizer)(text)

    whole = len(token_counts.token_starts(tokenizer)(solid))
    assert token_counts.count_in_chunks(solid, starts) == whole and sum(calls) < 4 * len(solid)
    mails = [f"u{i}@ex.com" for i in range(50_000)]
    docs = spark.createDataFrame([(1, " ".join(mails))], "doc_id long, text string")
    spans = private_data.find_private_data(docs).first().base
    assert [s.end - s.start for s in spans] == list(map(len, mails)) and spans[-1].end == len(" ".join(mails))
