"""Operators that compare documents with each other, against brute force on small tables."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import repeats
from logtally.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from logtally.llm.languages import fit_languages, identify_languages
from logtally.llm.mixing import capped_targets, cycled_weights, mix_sources, repeat_documents
from logtally.llm.near_duplicates import dart_signature, drop_near_duplicates, near_duplicates
from logtally.llm.repeats import repeated_passages
from logtally.llm.suffixes import repeated_starts
from logtally.llm.threads import rebuild_threads

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_exact_duplicates_also_with_a_weak_digest(spark):
    texts = ["a", "b", "a", None, "", "c", "a ", "b"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)] + [(2, "a", None, "s")], DOCS)
    for digest in (None, F.lit(1)):
        rows = exact_duplicates(docs, digest).collect()
        keep = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
        assert keep == {0: (2, 3), 2: (2, 3), 1: (7, 2), 7: (7, 2), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1)}
        assert sorted(r.doc_id for r in rows if r.kept) == [2, 4, 5, 6, 7]
        assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [2, 4, 5, 6, 7]
    assert exact_duplicates(docs.where("false")).count() == 0


def test_exact_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [rng.choice(["", "a", "A", "a\n", sentence(rng, 3), "same " * 2000]) for _ in range(300)]
    docs = spark.createDataFrame([(i, t or None, None, "s") for i, t in enumerate(texts)], DOCS)
    docs = docs.withColumn("at", F.lit("clash")).withColumn("_AT", F.lit("clash"))
    groups = {t: [i for i, other in enumerate(texts) if other == t] for t in texts}
    want = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect()} == want
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted((tuple(r) for r in docs.collect() if want[r.doc_id][2]), key=str)


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2**63, 300).astype(np.uint64)
    a = rng.integers(1, 6, 300) * 1.0
    b = np.where(rng.random(300) < 0.3, a + 1.5, a)
    same = np.mean(dart_signature(x, a, 4000) == dart_signature(x, b, 4000))
    assert abs(same - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 120) for _ in range(20)]
    for base in texts[:6]:
        for changes in (1, 2, 3, 8):
            words = base.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], None, "", "one two", "one two"]
    # The same shingles, but not as often: 50 or 58 times are nearly the same, 90 times are not.
    texts += [f"{texts[8]} " * n for n in (50, 58, 90)]
    sets = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in ((t or "").split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total():
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))
    assert {r.class_id: r.class_size for r in rows} == Counter(group)
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(group))
    assert near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("budget", [3, 1 << 20])
def test_suffix_sorting_finds_repeats_in_memory_and_from_disk(budget):
    rng = random.Random(1)
    for _ in range(400):
        length, parts = rng.choice([1, 2, 5, 9]), ["".join(rng.choices("abc", k=rng.randint(1, 20))).encode() for _ in range(4)]
        text = b"".join(b"".join(rng.choices(parts, k=rng.randint(0, 4))) + b"\xff" for _ in range(4))
        whole = [i for i in range(len(text) - length + 1) if 255 not in text[i : i + length]]
        times = Counter(text[i : i + length] for i in whole)
        got = repeated_starts(np.frombuffer(text, np.uint8), length, budget)
        assert [i for i in whole if got[i]] == [i for i in whole if times[text[i : i + length]] > 1]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    passage = sentence(rng, 130)
    texts = [sentence(rng, 100) + passage + sentence(rng, 60), passage[:500] + " é " + sentence(rng, 99), passage, passage]
    texts += ["x" * 900, "x" * 399, None, "", sentence(rng, 200)]
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - 399) if times[d[s : s + 400]] > 1 for k in range(s, s + 400)}
        left = bytes(b for k, b in enumerate(d) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].kept_sha256) == (len(d), len(gone), hashlib.sha256(left).hexdigest())
        assert rows[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_passages_go_from_400_bytes_on(spark):
    rng = random.Random(13)
    lengths = [300, 350, 399, 400, 401, 450, 600, 1500]
    passages = [sentence(rng, 600)[:n] for n in lengths]
    # The digits around a passage differ between its copies.
    texts = [f"{sentence(rng, 40)}{i}{passage}{i}{sentence(rng, 40)}" for i in range(3) for passage in passages]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    for row in repeated_passages(docs).collect():
        passage = passages[row.doc_id % len(passages)]
        gone = passage if len(passage) >= 400 else ""
        assert row.n_removed == len(gone)
        assert row.text == texts[row.doc_id].replace(gone, "")


def test_no_task_sorts_all_texts_around_a_common_passage(spark, monkeypatch):
    most, sort_shards = 20_000, repeats._sort_shards

    def watched(batches):
        def sizes():
            held = Counter()
            for batch in batches:
                for anchor, content in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                    held[anchor] += len(content)
                assert max(held.values(), default=0) <= most
                yield batch

        yield from sort_shards(sizes())

    monkeypatch.setattr(repeats, "SHARD_BYTES", most)
    monkeypatch.setattr(repeats, "_sort_shards", watched)
    rng = random.Random(9)
    passage = sentence(rng, 70)[:350]
    texts = [sentence(rng, 90) + passage + sentence(rng, 90) for _ in range(80)]
    texts += [texts[0][-700:], texts[1][:800] + sentence(rng, 20), texts[2], sentence(rng, 90)]
    times = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    for i, t in enumerate(texts):
        gone = {k for s in range(len(t) - 399) if times[t[s : s + 400]] > 1 for k in range(s, s + 400)}
        left = "".join(c for k, c in enumerate(t) if k not in gone)
        assert (rows[i].n_removed, rows[i].kept_sha256) == (len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert sum(r.n_removed > 0 for r in rows.values()) == 6


def test_languages_of_texts_held_out(spark):
    rng = random.Random(6)
    sounds = {"xx": ["ka", "ri", "to", "mu"], "yy": ["sch", "ent", "ung", "ber"]}
    rows = []
    for i in range(120):
        lang = rng.choice(["xx", "yy"])
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(15)), lang, "s"))
    docs = spark.createDataFrame([*rows, (500, None, "xx", "s"), (501, "12 !", None, "s"), (502, "karito", None, None), (503, "½ ²", None, None), (504, "①", None, None)], DOCS)
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 80).collect()}
    assert all(got[i].lang_pred == lang and 0.9 < got[i].score <= 1 for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in range(500, 505)] == ["und", "und", "xx", "und", "und"]
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_language_models_tell_all_n_grams_apart(spark):
    rng = random.Random(10)
    words = ["".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(6)) for _ in range(1500)]
    docs = spark.createDataFrame([(i, " ".join(words[i::10]), "zz", "s") for i in range(10)], DOCS)
    models = fit_languages(docs)
    padded = [f" {w} " for w in words]
    for n in (2, 3, 4):
        # At a word's start, the n-gram of each shorter length stands for itself.
        grams = {w[i : i + n] for w in padded for i in range(len(w) - n + 1)}
        assert len(models.keys[n - 1]) == len(grams)
    assert all((np.diff(k.astype(object)) > 0).all() for k in models.keys)
    sampled = fit_languages(docs, max_entries=len(models.keys[3]))
    assert 0 < len(sampled.keys[3]) < len(models.keys[3])


def test_character_probabilities_equal_plain_kneser_ney(spark):
    rng = random.Random(11)
    letters = "abé\U00010400\U00010401"  # the last two differ only in their second UTF-16 character
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(40)).lower() for _ in range(5)]
    models = fit_languages(spark.createDataFrame([(i, t, "zz", "s") for i, t in enumerate(texts)], DOCS))

    def units(word):
        coded = f" {word} ".encode("utf-16-le")
        return tuple(coded[i : i + 2] for i in range(0, len(coded), 2))

    padded = [units(word) for text in texts for word in text.split()]
    seen = Counter(w[max(0, i - 3) : i + 1] for w in padded for i in range(1, len(w)))
    counts = [Counter() for _ in range(5)]
    longer = {gram for w in padded for i in range(len(w)) for gram in [w[max(0, i - k) : i + 1] for k in range(1, 4)]}
    for gram, n in seen.items():
        counts[len(gram)][gram] = n
    for gram in longer:  # shorter n-grams count what can stand before them
        counts[len(gram) - 1][gram[1:]] += 1

    def probability(gram):
        same = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        below = probability(gram[1:]) if len(gram) > 1 else 1e-6
        if not same:
            return below
        once, twice = (sum(n == k for n in counts[len(gram)].values()) for k in (1, 2))
        discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
        return (max(0, same.get(gram, 0) - discount) + discount * len(same) * below) / sum(same.values())

    for text in ("ab", "éa ba", "\U00010428\U00010429a", "aaaaaa bébébé"):
        places = [w[max(0, i - 3) : i + 1] for w in map(units, text.split()) for i in range(1, len(w))]
        entropy, size = models.cross_entropies([text.encode()])
        assert size[0] == len(places)
        assert entropy[0][0] == pytest.approx(-np.mean([np.log(probability(g)) for g in places]), rel=1e-4)


def test_mix_meets_capped_targets(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.randint(1, 80)), None, rng.choice("aaaabc")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "one two three", None, None)], DOCS)
    mix = mix_sources(docs, cycled_weights(docs), 1.5).collect()
    size = Counter()
    for r in mix:
        size[r.source] += r.size
    # Weights 3, 1, 2, 3 for a, b, c and null; small sources stop at twice their size.
    target, weight, left = {}, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values())
    while over := [s for s in weight if s not in target and left * weight[s] / sum(w for t, w in weight.items() if t not in target) > 2 * size[s]]:
        target |= {s: 2.0 * size[s] for s in over}
        left = 1.5 * sum(size.values()) - sum(target.values())
    open_ = sum(w for t, w in weight.items() if t not in target)
    target |= {s: left * w / open_ for s, w in weight.items() if s not in target}
    for source in target:
        own = [r for r in mix if r.source == source]
        assert all(abs(r.target - target[source]) < 1e-6 * target[source] and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target[source]) <= 10
    again = mix_sources(docs.repartition(5), cycled_weights(docs), 1.5)
    assert sorted(map(str, again.collect())) == sorted(map(str, mix))
    assert repeat_documents(docs, again).count() == sum(r.copies for r in mix)


def test_threads_of_quoting_messages(spark):
    """The messages are made up for this test."""
    messages = [
        (1, 10, "Shall we meet?\nOn Monday?"),
        (2, 20, "Monday is fine.\n> Shall we meet?\n> On  MONDAY?"),
        (3, 30, "See you.\n> Monday is fine.\n>> Shall we meet?\n>> On Monday?"),
        (4, 40, "Something else"),
        (5, 50, "> never written\nHm."),
        (6, 60, None),
    ]
    docs = spark.createDataFrame(messages, "message_id long, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.quote_levels, r.body) for r in rebuild_threads(docs).collect()}
    assert got == {
        1: (1, None, 0, "Shall we meet?\nOn Monday?"), 2: (1, 1, 1, "Monday is fine."), 3: (1, 2, 2, "See you."),
        4: (4, None, 0, "Something else"), 5: (5, None, 1, "Hm."), 6: (6, None, 0, ""),
    }
    assert rebuild_threads(docs.where("false")).count() == 0


def test_threads_whose_lines_were_written_before(spark):
    """The messages are made up for this test."""
    messages = [
        (1, 10, "Shall we meet?"),
        (2, 11, "Yes.\n> Shall we meet?"),
        (3, 12, "Is it done?"),
        (4, 13, "Yes.\n> Is it done?"),
        (5, 14, "Thanks!\n> Yes.\n>> Is it done?"),
        (6, 15, "Good.\n> Thanks!\n>> Yes.\n>>> Is it done?"),
        (7, 20, "First news\nAnn Example\nExample Street"),
        (8, 21, "Second news\nAnn Example\nExample Street"),
        (9, 22, "Read it.\n> Second news\n> Ann Example\n> Example Street"),
        (10, 23, "Me too.\n> Second news\n> Example Street"),
        (11, 30, "Yes."),
        (12, 31, "To what?\n> Yes."),
    ]
    docs = spark.createDataFrame(messages, "message_id long, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in rebuild_threads(docs).collect()}
    assert got == {
        1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (3, 5),
        7: (7, None), 8: (8, None), 9: (8, 8), 10: (8, 8), 11: (11, None), 12: (11, 11),
    }


def test_conversations_that_open_alike_stay_apart(spark):
    """The messages are made up for this test."""
    messages = [
        (1, 10, "Hi"), (2, 20, "Hello Ann\n> Hi"), (3, 500, "Hi"), (4, 510, "Hello Bob\n> Hi"), (5, 30, "How are you?\n> Hello Ann\n>> Hi"),
        (6, 510, "Hi"), (7, 600, "Who is there?\n> Hi"), (8, None, "Hi"), (9, None, "Lost\n> Hi"),
    ]
    docs = spark.createDataFrame(messages, "message_id long, sent long, text string")
    want = {1: (1, None), 2: (1, 1), 5: (1, 2), 3: (3, None), 4: (3, 3), 6: (6, None), 7: (6, 6), 8: (8, None), 9: (9, None)}
    for sent in (F.col("sent"), F.timestamp_seconds("sent")):
        rows = rebuild_threads(docs.withColumn("sent", sent)).collect()
        assert {r.message_id: (r.conversation_id, r.parent_id) for r in rows} == want


def test_threads_equal_a_plain_search(spark):
    """Conversations made up for this test; each message quotes the one before it in full."""
    rng = random.Random(12)
    messages, parents = [], {}
    for conversation in range(40):
        quoted, before, at = [], None, rng.randrange(1000)
        for _ in range(rng.randint(1, 6)):
            number, own = len(messages), rng.choice(["Hi", "Yes.", "No.", sentence(rng, 4)])
            lines = [own, *["> " + line if line[0] != ">" else ">" + line for line in quoted]]
            messages.append((number, at, "\n".join(lines)))
            parents[number], before, quoted, at = before, number, lines, at + rng.randint(1, 50)
    docs = spark.createDataFrame(messages, "message_id long, sent long, text string")
    got = {r.message_id: r.parent_id for r in rebuild_threads(docs).collect()}
    text = {number: (at, body) for number, at, body in messages}

    def plain(number):
        """The latest earlier message with exactly the quoted text."""
        at, body = text[number]
        quoted = "\n".join(line[2:] if line[1] == " " else line[1:] for line in body.split("\n")[1:])
        same = [(a, other) for other, (a, b) in text.items() if b == quoted and a < at]
        return max(same)[1] if same else None

    assert got == {number: plain(number) for number in text}
    assert sum(got[n] == parents[n] for n in got) > 0.9 * len(got)


def test_targets_equal_plain_water_filling(spark):
    rng = random.Random(8)
    sources = [(f"s{i}", rng.choice([0, 5, 40, 900, 20_000]), rng.choice([None, 0.0, 0.5, 1.0, 3.0])) for i in range(300)] + [(None, 70, 2.0)]
    table = spark.createDataFrame(sources, "_source string, source_size long, weight double")
    for share in (0.0, 0.3, 1.5, 5.0):
        total = share * sum(size for _, size, _ in sources)
        held = {source for source, _, weight in sources if not weight}
        want = dict.fromkeys(held, 0.0)
        while True:
            rest = [s for s in sources if s[0] not in held]
            level = (total - sum(want.values())) / (sum(weight for _, _, weight in rest) or 1.0)
            above = {source: 2.0 * size for source, size, weight in rest if weight * level > 2.0 * size}
            if not above:
                break
            want |= above
            held |= set(above)
        want |= {source: weight * level for source, _, weight in rest}
        got = {r._source: r.target for r in capped_targets(table, total, 2.0).collect()}
        assert got == pytest.approx(want)
