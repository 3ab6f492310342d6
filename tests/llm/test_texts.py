"""Operators that look at each text by itself, against public libraries and plain searches."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest

from logtally.llm.automata import Automaton, Pattern
from logtally.llm.byte_bpe import byte_bpe_round_trip, read_ranks
from logtally.llm.pretokens import PATTERN
from logtally.llm.quality import keep_good_documents, quality_rules
from logtally.llm.secrets import BASE_RULES, Scanner, find_secrets
from logtally.llm.token_counts import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\n \n  next\tx", "it's 12,5 %", "漢字 かな ééé", "x" * 30_000,
    "<|endoftext|> and <|endoftext|>", "same text", "same text", "  \x85 \x1c end ", "ab " * 9_000,
]


@pytest.fixture
def odd(spark):
    """Odd texts in a table with further columns, one of which is named like a result."""
    rows = [(i, text, None, i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens long")


def test_token_counts_equal_the_library(odd):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts(odd, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)
    assert token_counts(odd.where("false"), path).count() == 0


def test_encoding_equals_the_library_and_decodes(odd):
    import tiktoken

    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for row in byte_bpe_round_trip(odd, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.lossless and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_vocabulary_without_all_bytes_is_refused(spark, scratch):
    with open(f"{scratch}/few.tiktoken", "wb") as f:
        f.write(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe_round_trip(spark.createDataFrame([(1, "a")], "doc_id long, text string"), f"{scratch}/few.tiktoken")


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[^a-c]{2,3}x", "a{2}|b{1,}", r"\x20?[\]a-]+"])
def test_automaton_accepts_what_the_expression_matches(pattern):
    automaton, rng = Automaton([Pattern(pattern)]), random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("abcdex -]", k=rng.randint(0, 6)))
        state = automaton.start
        for byte in text.encode():
            state = automaton.table[state][byte]
        assert bool(automaton.accepts[state]) == bool(re.fullmatch(pattern, text)), text


def test_secrets_equal_plain_searches():
    """The credentials are made up for this test."""
    scanner, rng = Scanner(BASE_RULES), random.Random(1)
    plain = [(re.compile(BASE_RULES[0].pattern, re.I | re.A), 2, 6), (re.compile("AKIA[A-Z0-9]+"), 0, 20), (re.compile("[0-9a-f]+"), 0, 24)]
    parts = ["password", "token", "Secret", "api_key", "=", ":", " ", "'", "AKIA", "ABCDEFGHIJKLMNOPQRST", "0123456789abcdef", "é", "-", "=="]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = sorted((m.start(), m.end(), k) for k, (p, g, n) in enumerate(plain) for m in p.finditer(text) if len(m[g]) >= n)
        assert scanner.spans(text.encode()) == want, text


def test_secrets_of_odd_texts_and_of_a_key_file(spark, odd):
    assert {r.spans for r in find_secrets(odd).collect()} == {""}
    # A made-up header, without a key.
    rows = spark.createDataFrame([(1, "é -----BEGIN RSA PRIVATE KEY-----")], "doc_id long, text string")
    assert find_secrets(rows).first().spans == "private_key:2:33"


def test_quality_rules(spark, odd):
    rng = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta", "stone", "river", "cloud", "light"]
    good = [" ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(90)) for _ in range(30)]
    loud = [" ".join(f"{w.upper()}!!" for w in text.split()) for text in good[:10]]
    repeated = "\n".join(["one and the same line here"] * 20)
    docs = spark.createDataFrame(list(enumerate([*good, *loud, repeated, None, ""])), "doc_id long, text string")
    trusted = docs.where("doc_id < 20").select("doc_id")
    rows = {r.doc_id: r for r in quality_rules(docs, trusted).collect()}
    assert [i for i in range(43) if rows[i].kept] == list(range(30))
    assert (rows[40].n_words, rows[40].n_dup_lines, rows[40].n_repeat_words, rows[40].base_failed) == (120, 19, 120, True)
    assert rows[41].n_words == rows[42].n_words == 0
    assert sorted(r.doc_id for r in keep_good_documents(docs, trusted).collect()) == list(range(30))
    # Without trusted text only the base rules decide.
    assert quality_rules(docs, trusted.where("false")).where("kept").count() == 40
    assert quality_rules(odd, trusted).count() == len(ODD_TEXTS)
