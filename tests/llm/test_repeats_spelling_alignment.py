"""Removal of later copies, spelling variants and token alignment against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from obsflow.llm import alignment, bloom, spelling, suffix_dedup


def rows_by_id(df):
    return {row.doc_id: tuple(row)[1:] for row in df.collect()}


def without_later_copies(texts):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        found[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return found


def test_later_copies_are_removed(spark, documents, nothing, texts):
    found = {i: (*row[:3], bytes(row[3])) for i, row in rows_by_id(suffix_dedup.remove_later_copies(documents)).items()}
    assert found == without_later_copies(texts)
    assert suffix_dedup.remove_later_copies(nothing).count() == 0


def test_copies_at_every_offset_and_periodic_texts(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdé ") for _ in range(130))
    texts = [passage[at : at + 99 + at % 4] + str(at) * (at % 7) + passage[: 110 - at] for at in range(25)]
    long = "".join(rng.choices("abcdefgh ", k=suffix_dedup.PART_WINDOWS + 5000))
    texts += [long, long[-9000:], "ab" * 400, "b" + "ab" * 90, passage * 5, "x" * 99, "x" * 101]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {i: (*row[:3], bytes(row[3])) for i, row in rows_by_id(suffix_dedup.remove_later_copies(rows)).items()}
    assert found == without_later_copies(texts)


def test_only_texts_with_marks_are_compressed_for_the_join(spark):
    rows = spark.range(500).selectExpr("id AS doc_id", "id AS _row", "cast(id % 7 AS int) AS _text_hash", "binary(concat('text ', id)) AS _text")
    marked, others = suffix_dedup.split_by_marks(rows, rows.where("doc_id % 50 = 0").select("_row", "_text_hash"))
    first, rest = {row.doc_id for row in marked.collect()}, {row.doc_id: bytes(row._text) for row in others.collect()}
    assert first >= set(range(0, 500, 50)) and len(first) < 50
    assert rest == {i: f"text {i}".encode() for i in range(500) if i not in first}


def test_filter_holds_all_its_keys_and_few_others(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 5000)
    held = bloom.build(spark.createDataFrame([(int(k),) for k in keys], "hash long"), len(keys))
    others = np.random.default_rng(2).integers(0, 1 << 63, 20000).astype(np.uint64)
    assert held.may_hold(keys.view(np.uint64)).all() and held.may_hold(others).mean() < 0.03


def variants_by_hand(texts, one_in):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % one_in else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = defaultdict(set)
    for a in words:
        for b in words:
            if abs(len(a) - len(b)) <= 1 and a != b:
                short, long = sorted((a, b), key=len)
                same = len(os.path.commonprefix((a, b)))
                if short[same + (len(a) == len(b)) :] == long[same + 1 :]:
                    near[a].add(b)
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_spelling_variants(spark, nothing):
    rng = random.Random(9)
    usual = ["".join(rng.choice("aeinrté") for _ in range(rng.randint(6, 9))) for _ in range(12)]
    texts = [None, "", "中文 abcdef\u0100abcdef 12", "Straße"]
    for _ in range(150):
        words = rng.choices(usual, k=40)
        at = rng.randrange(40)
        place = rng.randrange(5)
        words[at] = words[at][:place] + rng.choice(["", "x", "É", words[at][place] * 2]) + words[at][place + 1 :]
        texts.append(" ".join(words).replace(" a", " A") + ".")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows, spelling.drop_letters(29)).collect()}
    want = variants_by_hand(texts, 29)
    assert found == want and any(row[0] for row in want.values())
    assert spelling.spelling_variants(nothing).count() == 0


def aligned_by_hand(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{alignment.FIRST_FILE}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.SECOND_FILE}")
    letters = alignment.byte_letters()
    documents, counts, most = {}, Counter(), Counter()
    for i, text in enumerate(texts):
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        owners = [
            [k for k, t in enumerate(a) for _ in bytes(map(letters.get, first.id_to_token(t)))],
            [k for k, t in enumerate(b) for _ in (b"?" if second.is_byte(t) else second.id_to_piece(t).replace("\u2581", " ").encode())],
        ]
        if not text or "\u2581" in text:
            documents[i] = None
            continue
        overlaps = sorted(set(zip(*owners, strict=True)))
        links = [(a[x], b[y]) for x, y in overlaps]
        groups, last = [], (-1, -1)
        for x, y in overlaps:
            if x > last[0] and y > last[1]:
                groups.append((set(), set()))
            groups[-1][0].add(x)
            groups[-1][1].add(y)
            last = (x, y)
        told = ";".join("|".join(",".join(str(ids[k]) for k in sorted(side)) for ids, side in zip((a, b), group)) for group in groups)
        documents[i] = (len(a), len(b), len(groups), links, hashlib.sha256(told.encode()).hexdigest())
        counts.update(links)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        i: (0, 0, 0, 0, 0, 0, "") if d is None else (*d[:3], len(d[3]), sum(counts[k] == most[k[1]] for k in d[3]), sum(counts[k] for k in d[3]), d[4])
        for i, d in documents.items()
    }


def test_aligned_tokens(spark, documents, nothing, texts):
    odd = ["a  b", " lead", "trail ", "x\ny \n z  \t w", "a\u2581b ok", "</s> <|endoftext|> <0x41>", "aaa aaaaaaa", " ", "\n", "\u2126 \ufb01 中文 字", None]
    found = rows_by_id(alignment.align_tokenizers(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")))
    assert found == aligned_by_hand(odd)
    assert rows_by_id(alignment.align_tokenizers(documents)) == aligned_by_hand(texts)
    assert alignment.align_tokenizers(nothing).count() == 0


def test_rare_links_are_looked_up_by_a_join(documents, texts, monkeypatch):
    for most in (0, 40):
        monkeypatch.setattr(alignment, "FREQUENT_LINKS", most)
        assert rows_by_id(alignment.align_tokenizers(documents)) == aligned_by_hand(texts)
