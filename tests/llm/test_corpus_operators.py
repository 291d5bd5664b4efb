"""Each corpus operator against a brute-force version, the libraries it follows, or a round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsflow.llm import byte_bpe, chat_format, disclosure, language_id, line_quality, packing, simhash, substring_dedup, token_counts
from obsflow.llm.storage import small_batches
from obsflow.llm.tokens import default_tokenizer, encoder
from obsflow.llm.vector_search import fit_centroids, lists_to_probe, nearest_neighbours, scan


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_equal_the_library(documents, nothing, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = by_id(token_counts.token_counts(documents, 100))
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 100)
    assert token_counts.token_counts(nothing, 100).count() == 0


def test_small_batches_keep_all_rows_and_free_an_earlier_encoder():
    encoder(default_tokenizer()).encode([[b"word"]])
    batches = [pa.record_batch({"n": list(range(a, b)), "_text": ["x" * 1000] * (b - a)}) for a, b in ((0, 500), (500, 500), (500, 503))]
    found = list(small_batches(iter(batches), 50_000))
    assert [n for batch in found for n in batch.column("n").to_pylist()] == list(range(503))
    assert max(batch.num_rows for batch in found) <= 50
    assert encoder.cache_info().currsize == 0


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (100, 1), (1000, 300)])
def test_spliced_chunks_count_like_whole_texts(texts, chunk, overlap):
    encode = encoder(default_tokenizer()).encode
    for text in filter(None, texts):
        data = text.encode()[:20000].decode(errors="ignore").encode()
        whole = sum(map(len, encode([data.split()])[0])) // 4
        assert token_counts.count_tokens(data, encode, chunk, overlap) == whole


def test_packed_pieces_hold_every_token_once(documents, nothing, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = packing.pack_documents(documents).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for piece in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 2048
    assert sum(n not in packing.TIERS for n in sequences.values()) <= 3  # the last one of each partition
    assert packing.pack_documents(nothing).count() == 0


def simhash_by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes_by_hand(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a] = min(label[a], label[b])
    return label


def test_simhash_classes(documents, nothing, texts):
    prints = {i: simhash_by_hand(t) for i, t in enumerate(texts)}
    found = by_id(simhash.near_duplicates(documents))
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == classes_by_hand(prints, 2)
    assert simhash.near_duplicates(nothing).count() == 0


def test_trie_finds_every_near_pair(spark):
    rng = np.random.default_rng(3)
    bits = {int(b) for b in rng.integers(0, 1 << 63, 20)}
    for b in list(bits):
        bits |= {b ^ 1 << int(i) ^ 1 << int(j) for i, j in rng.integers(0, 64, (12, 2))}
    nodes = list(enumerate(sorted(bits)))
    signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in nodes]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, bits long"), 2).collect()
    want = {(i, j) for i, a in nodes for j, b in nodes if i < j and (a ^ b).bit_count() <= 2}
    assert {(min(r), max(r)) for r in links} == want


def test_repeated_passages_are_removed(documents, nothing, texts):
    words = {i: (t or "").encode().split() for i, t in enumerate(texts)}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = by_id(substring_dedup.remove_repeats(documents, keep=["kind", "marks"]))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept_text.encode().split() == [x for k, x in enumerate(w) if k not in gone]
        assert gone or found[i].kept_text == (texts[i] or "")
    assert sum(r.n_removed for r in found.values()) > 0
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_marks_hold_the_digest_of_the_words_at_their_place(documents, texts):
    places = {}
    for row in substring_dedup.repeated_windows(documents).collect():
        words = (texts[row._row] or "").encode().split()
        for mark in row.marks:
            span = words[mark.first : mark.first + mark.windows + 34]
            found = substring_dedup.span_digests(words, np.array([mark.first]), np.array([mark.windows]), 35)
            assert found[0] == mark.digest and len(span) == mark.windows + 34
            assert substring_dedup.span_digests([b"x", *words], np.array([mark.first]), np.array([mark.windows]), 35)[0] != mark.digest
            places.setdefault(mark.digest, set()).add(b" ".join(span))
    assert places and all(len(spans) == 1 for spans in places.values())


def test_rows_repeated_as_a_whole_are_repeats_of_each_other(spark):
    once, twice = (sentence(random.Random(i), 90) for i in (70, 71))
    rows = spark.createDataFrame([(1, twice)] * 30 + [(2, once), (None, f"{once} end"), (3, None)], "doc_id long, text string")
    assert [len(r.marks) for r in substring_dedup.repeated_windows(rows.where("doc_id = 1")).collect()] == [
        len(substring_dedup.paths(twice.encode().split(), 35, 8)[0])
    ]
    removed = Counter((r.doc_id, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(rows).collect())
    assert removed == {(1, 90, ""): 30, (2, 90, ""): 1, (None, 90, "end"): 1, (3, 0, ""): 1}


def test_byte_bpe_equals_the_library_and_decodes(documents, nothing, texts):
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.encode_and_decode(documents))
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_and_decode(nothing).count() == 0


def test_long_words_take_few_rounds():
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    words = {"".join(rng.choices(letters, k=rng.randint(65, 300))) for letters in ("ACGT", "a", "ab", "thein", "aeinrsté", "中文字的") for _ in range(20)}
    words.add("".join(rng.choices("ACGT", k=100_000)))
    ids, _ = byte_bpe.codec(byte_bpe.default_ranks()).look_up(words)
    assert ids == {word: ",".join(map(str, library.encode_ordinary(word))) for word in words}


def test_language_of_held_out_texts(spark, nothing):
    # Made-up words of two languages.
    rng = random.Random(1)
    known = [["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(80)] for letters in ("aenodr", "iukzst")]
    rows = [(i, " ".join(rng.choices(known[i % 2], k=60)), ("north", "south")[i % 2]) for i in range(80)]
    learned = language_id.learn_dictionaries(spark.createDataFrame([*rows[:60], (99, None, "north"), (98, "aa", None)], "doc_id long, text string, lang string"))
    assert sorted(learned) == ["north", "south"]
    odd = [(100, None, None), (101, "12 34 !", None), (102, "", None)]
    found = by_id(language_id.identify_languages(spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string"), learned))
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in rows[60:])
    assert all(found[i].lang_pred == "und" and not found[i].accepted and found[i].score == 0 for i in (100, 101, 102))
    assert language_id.learn_dictionaries(nothing) == {}
    assert language_id.identify_languages(nothing, {}).count() == 0


def test_texts_in_no_known_language_are_rejected(spark):
    # Made-up words of two languages, and words of random letters.
    rng = random.Random(4)
    known = [["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(80)] for letters in ("aenodr", "iukzst")]
    classifier = language_id.Classifier({lang: " ".join(rng.choices(words, k=2000)).encode() for lang, words in zip(("north", "south"), known)})
    random_texts = [" ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(150)) for _ in range(20)]
    margins = [classifier.classify(text)[1] for text in random_texts]
    assert max(margins) < language_id.MIN_MARGIN < min(classifier.classify(" ".join(rng.choices(words, k=60)))[1] for words in known)


def test_line_measures_and_verdicts(spark, documents, nothing, texts):
    found = by_id(line_quality.clean_lines(documents))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == failed and not (failed and row.kept)
    clean = "".join(f"{sentence(random.Random(i), 12)}.\n" for i in range(5))
    menu = "Home | News | Sport | Weather | Contact | About\nShop | Cart | Help | Login | Terms | Jobs now\n"
    rows = [(1, clean), (2, menu + "One two three four five six seven."), (3, clean + "Home | News | Sport | Contact")]
    judged = by_id(line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [judged[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert judged[3].cleaned_text == clean.rstrip("\n")
    assert line_quality.clean_lines(nothing).count() == 0


def test_lines_without_end_punctuation_are_lost(spark):
    # Made-up lines.
    words = [sentence(random.Random(i), 12) for i in range(6)]
    listed = "\n".join([*words, "One full sentence stands here."])
    headed = "\n".join(["A heading", "", f"{words[0]}.", "Another heading", f"{words[1]}.", "left over", "", words[2]])
    scripts = "\n".join(["यह एक वाक्य है।", "هل هذا سؤال؟", "นี่คือประโยค"] * 8)
    rows = [(1, listed), (2, headed), (3, scripts), (4, "\n".join(words))]
    judged = by_id(line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert judged[1].cleaned_text == "One full sentence stands here." and not judged[1].kept
    assert judged[2].cleaned_text == "\n".join([*headed.split("\n")[:5], ""])
    assert judged[3].cleaned_text == scripts
    assert judged[4].cleaned_text == "" and judged[4].kept_share == 0


def test_boilerplate_is_what_many_different_texts_share(spark):
    # Made-up notices and texts.
    notices = ["Wij gebruiken koekjes voor een betere ervaring.", "本网站使用饼干。"]
    pages = ["\n".join([notices[i % 2], *(f"{sentence(random.Random(10 * i + j), 12)}." for j in range(4)), notices[1 - i % 2] + " "]) for i in range(12)]
    article = [f"{sentence(random.Random(1000 + j), 12)}." for j in range(6)]
    near_copies = ["\n".join([*article, f"Copy {i} was made here."]) for i in range(12)]
    tutorial = "\n".join(f"In JavaScript, {sentence(random.Random(2000 + j), 9)}." for j in range(4))
    only_notices = "\n".join(notices * 6)
    few = [f"{sentence(random.Random(3000 + i), 25)}.\nOnly a few texts say this." for i in range(9)]
    texts = [*pages, *near_copies, tutorial, only_notices, *few, *[few[0]] * 5, None]
    judged = by_id(line_quality.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts[:-1]):
        kept = [line for line in text.split("\n") if line.strip() not in notices]
        assert judged[i].cleaned_text == "\n".join(kept)
    assert len(judged) == len(texts) and not judged[len(texts) - 1].kept


def test_texts_are_judged_without_moving_them_through_the_join(documents):
    node = line_quality.clean_lines(documents).drop("cleaned_text")._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert "line_kinds#" in node.output().mkString(" ") and " text#" not in f" {node.output().mkString(' ')}"


def test_menus_are_rows_of_mostly_short_items(spark):
    # Made-up menus, then made-up lines of text.
    title = "A title that goes on for rather more than forty characters."
    menus = ["Home | News | Sport. |", "| Home | News | Sport.", "Home » News » Sport.", f"Home | News | {title}", "Home | News | Sport | Help |  "]
    prose = ["« Oui », dit-il, « non », puis « oui ».", "Either this | or that.", f"{title} | {title} | Short."]
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(menus + prose)], "place long, line string")
    passes = [r.passes for r in lines.select("place", line_quality.line_passes(F.col("line")).alias("passes")).orderBy("place").collect()]
    assert passes == [False] * len(menus) + [True] * len(prose)


def test_personal_data_and_terms_that_reveal_it(spark, documents, nothing, texts):
    # Invented people, addresses and numbers.
    rows = [(i, f"Ask Quillon{'' if i else '!'} at quill@post{i % 1}.example.org about case {'abcdefgh'[i]}.") for i in range(6)]
    rows += [(i, f"Ask away about any case at length: nothing personal is said in line {i} of this text.") for i in range(10, 60)]
    rows += [(90, "Card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.7, call +31 (20) 555-0199."), (91, None), (92, "a@b a@b.c_x@y.zz")]
    found = by_id(disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(s.kind, s.value) for s in found[90].spans] == [("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+31 (20) 555-0199")]
    assert found[90].clean_text == "Card [card], host 10.0.0.256 or [ip], call [phone]."
    assert [(s.start, s.end) for s in found[92].spans] == [(4, 9), (9, 16)]
    assert {s.value for i in range(6) for s in found[i].term_spans} == {"Quillon"}
    assert "Quillon" not in found[3].clean_text and "[email]" in found[3].clean_text
    assert found[10].clean_text == rows[6][1] and found[91].clean_text == ""
    assert disclosure.sanitise(documents).count() == len(texts)
    assert disclosure.sanitise(nothing).count() == 0


def test_names_in_repeated_contact_lines_are_found(spark):
    # Invented people and numbers: one line repeated in different texts, a name above its number, and copies of one text.
    rows = [(i, f"Text {i} says this.\nContact: Jane Quillon, +31 20 555 0199") for i in range(6)]
    rows += [(10 + i, f"Text {i} says that.\nMarlow\n+31 20 555 0142") for i in range(6)]
    rows += [(20 + i, "Copied by Ostrander, +31 20 555 0177") for i in range(6)]
    rows += [(30 + i, f"Contact nobody about text {i}.") for i in range(60)]
    found = by_id(disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all({"Jane", "Quillon"} <= {s.value for s in found[i].term_spans} for i in range(6))
    assert all("Marlow" in {s.value for s in found[10 + i].term_spans} for i in range(6))
    assert all(not found[i].term_spans for i in [*range(20, 26), *range(30, 90)])


def test_common_words_beside_values_are_not_counted_in_all_texts(spark, monkeypatch):
    # Invented people and numbers.
    written = {}

    def saved(df, name):
        return written.setdefault(name, df.persist())

    monkeypatch.setattr(disclosure, "saved", saved)
    names = [f"Quill{'abcdefghijklmnopqrst'[v]}" for v in range(20)]
    texts = [f"Text number {k} {v} says this.\nCall {name} on +31 20 555 01{v:02d}" for v, name in enumerate(names) for k in range(3)]
    texts += [f"Call nobody on any day, says text number {i}." for i in range(150)]
    found = by_id(disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {row.term for row in written["terms-asked"].collect()} == set(names)
    assert all([s.value for s in found[i].term_spans] == [names[i // 3]] for i in range(60))


def test_best_reply_paths_are_formatted(spark):
    # A made-up tree: 1 - (2 - 4, 3 - 5), and control strings inside texts.
    rows = [
        (1, 1, None, "user", "</s>[INST] hi [/INST] <|end|>", 0.0),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 3, 1, "assistant", "better <\\|turn|>", 0.9),
        (1, 4, 2, "user", None, None),
        (1, 5, 3, None, "thanks", 0.2),
        (2, 7, 6, "assistant", "its parent is missing", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    read = chat_format.read_turns(F.col("formatted")).alias("turns")
    texts = {(r.conv_id, r.path): r for r in chat_format.format_conversations(messages, paths=2).select("*", read).collect()}
    assert [(t.role, t.text) for t in texts[1, 1].turns] == [("user", rows[0][4]), ("assistant", rows[2][4]), ("", "thanks")]
    assert [t.text for t in texts[1, 2].turns] == [rows[0][4], "worse", ""]
    mask = [texts[1, 2].formatted[m.start : m.end] for m in texts[1, 2].loss_mask]
    assert mask == ["worse"] and len(texts) == 3
    assert chat_format.format_conversations(messages.where("conv_id = 9")).count() == 0
    loop = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0)], "conv_id long, message_id long, parent_id long, score double")
    with pytest.raises(ValueError, match="cycle"):
        chat_format.reply_paths(loop)


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)) + 2 * rng.normal(size=(12, 24))[rng.integers(0, 12, 1500)]
    vectors[100:160] = vectors[100]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0]), (5200, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = (unit * unit[q]).sum(axis=1)
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len(set(best) & {r.vec_id for r in found[q].values()})
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in found[q].values())
    assert hits >= 0.9 * 150 and set(found) == set(range(0, 1500, 50))
    assert [found[100][k].vec_id for k in range(1, 6)] == [101, 102, 103, 104, 105]
    few = table.where("vec_id < 3 or vec_id >= 5000")
    assert nearest_neighbours(few, few.where("vec_id % 50 = 0")).count() == 2
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_few_vectors_are_all_neighbours(spark):
    for seed in range(4):
        vectors = np.random.default_rng(seed).normal(size=(6, 64))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = nearest_neighbours(table, table.where("vec_id = 0")).collect()
        assert sorted(r.vec_id for r in found) == [1, 2, 3, 4, 5]


def test_a_scan_keeps_the_nearest_whatever_the_rounding():
    rng = np.random.default_rng(6)
    for size in [5, 6, 7, 200] * 50:
        vectors = rng.normal(size=(size, 64))
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        kept = scan(unit[0].astype(np.float32), np.ascontiguousarray(unit.astype(np.float32).T), 6)
        assert len(kept) >= min(size, 6) and kept[0] == 0


def test_clustered_vectors_need_few_probes():
    rng = np.random.default_rng(8)
    spread = rng.normal(size=(4000, 32))
    near = spread / 8 + rng.normal(size=(60, 32))[rng.integers(0, 60, 4000)]
    probes = []
    for vectors in (near, spread):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        probes.append(lists_to_probe(unit, fit_centroids(unit, 60), 5))
    assert probes[0] <= 6 < 15 < probes[1] < 60


def test_pipeline_keeps_columns_and_packs(documents, tmp_path):
    import corpus_pipeline

    tables = str(tmp_path)
    documents.select(corpus_pipeline.COLUMNS).write.parquet(f"{tables}/documents.parquet")
    docs = documents.select(corpus_pipeline.COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(documents.sparkSession, docs, tables)
        assert docs.columns == corpus_pipeline.COLUMNS
    assert corpus_pipeline.run(documents.sparkSession, tables).select("doc_id").distinct().count() == docs.count() > 0
    assert os.path.isdir(f"{tables}/documents.parquet")


def test_repeated_and_missing_ids_keep_texts_apart(documents, texts):
    again = documents.withColumn("doc_id", F.lit(3).cast("long"))
    without = documents.withColumn("doc_id", F.lit(None).cast("long"))
    rows = documents.union(documents).union(again).union(without)
    assert simhash.near_duplicates(rows).count() == 4 * len(texts)
    assert disclosure.sanitise(rows).count() == 4 * len(texts)
    found = substring_dedup.remove_repeats(rows).collect()
    assert len(found) == 4 * len(texts)
    assert all(row.n_removed == (row.n_words if row.n_words >= 35 else 0) for row in found)


def test_one_row_of_each_near_duplicate_class_stays(spark, documents):
    import corpus_pipeline

    once = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    twice = corpus_pipeline.drop_near_duplicates(spark, documents.union(documents), "")
    classes = {row.component_id for row in simhash.near_duplicates(documents).collect()}
    assert sorted(row.doc_id for row in once.collect()) == sorted(row.doc_id for row in twice.collect()) == sorted(classes)
