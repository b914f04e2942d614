"""Document jobs against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import re
import tracemalloc
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import languages, near_duplicates, packing, personal_data, quality, repeated_lines, segmentation, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = r"[^\x20\x09-\x0D]+"
# Invented people and numbers.
PRIVATE = ("Write to ann.b@mail.example.org or x@y.zz, call +49 (30) 1234-5678; host 10.0.0.255 not 10.0.0.256, "
           "card 4111 1111 1111 1111, no card 4111 1111 1111 1112. \U0001f600 last@one.example")


def long_text(seed: int, n: int = 120) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def texts() -> list[str | None]:
    base = long_text(1).split()
    near = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in (10, 40, 70, 118)]
    far = " ".join(base[:60] + long_text(2, 60).split())
    return [None, "", "  \n\t ", "one", "one", "One TWO", "a b c d e f", PRIVATE, PRIVATE, " ".join(base), *near, far,
            long_text(3, 30_000), "same eight words come here again and again\n" * 9, "<|endoftext|> it's Élan, don't!\r\n#tag|x",
            "x\n\nx\ny \n y", "9" * 3000, "\n".join(f"line {i} of text" for i in range(9))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "en", "web" if i % 3 else None, 0, "other") for i, x in enumerate(texts())]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None), rows[9]], SCHEMA).repartition(3)


JOBS = [near_duplicates.find_near_duplicates, personal_data.report, quality.judge, repeated_lines.remove_repeated_lines,
        token_counts.count_tokens, packing.pack, segmentation.segment, near_duplicates.without_near_duplicates,
        personal_data.redact, languages.accepted_documents]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_an_empty_table_gives_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text, size):
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_are_those_of_all_pairs(docs, size):
    sets = {i: shingles(x, size) for i, x in enumerate(texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = rows_of(near_duplicates.find_near_duplicates(docs, size=size).where("doc_id is not null"))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("copies", [100, 2000])
def test_loosely_linked_copies_stay_one_group(spark, copies):
    """Every copy is linked with the original only, which is one of many in its buckets."""
    base, rng, rows = long_text(5, 400).split(), np.random.default_rng(6), []
    for i in range(copies):
        changed = set(rng.choice(np.arange(5, 390, 6), 8 if i else 0, replace=False))
        rows.append((i, " ".join(f"v{i}" if k in changed else word for k, word in enumerate(base))))
    sets = [shingles(text, 5) for _, text in rows]
    assert all(100 * len(sets[0] & x) >= 80 * len(sets[0] | x) for x in sets)
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def known_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, form, good) in enumerate(forms) for m in re.finditer(form, text or "") if good(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_personal_data_of_known_form(docs):
    found = rows_of(personal_data.report(docs))
    for i, text in enumerate(texts()):
        assert found[i]["base_sha256"] == hashlib.sha256(known_spans(text).encode()).hexdigest(), i
    assert [found[7][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [3, 1, 1, 1]


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    # Invented addresses and customer codes.
    rows = [(i, f"Some words, contact: person{i}@mail.example today") for i in range(40)]
    rows += [(90, "Some words, contact: AB-12345-X today"), (91, "Some words, chapter AB-99999-X today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = rows_of(personal_data.report(docs))
    assert (found[90]["spans"], found[91]["spans"]) == ("id:21:31", "")
    clean = rows_of(personal_data.redact(docs))
    assert clean[90]["text"] == "Some words, contact: [ID] today" and clean[91]["text"] == rows[-1][1]
    assert clean[3]["text"] == "Some words, contact: [EMAIL] today"


def test_keys_after_a_pattern_of_several_words(spark):
    # Invented keys, one of another form after the same words, and numbers in quotes elsewhere.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set the token = "{key(i)}" here and say "{i} times 12345-{i}" too') for i in range(20)]
    rows += [(90, 'my token = "Q7-1234-zz" is new'), (91, f"the commit {key(91)} and the \"Q8-1234-zz\" are public")]
    found = rows_of(personal_data.report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {found[i]["spans"] for i in range(20)} == {"id:17:57"}
    assert (found[90]["spans"], found[91]["spans"]) == ("id:12:22", "")


def test_other_columns_may_have_any_names(spark):
    names = ["cuts", "cut_id", "cut_content", "span_id", "span_text", "found_spans", "refused_id", "refused_text", "found", "content", "row", "window"]
    line = "one two three four\nfive six seven\neight nine ten\n"
    # Invented address.
    docs = spark.createDataFrame([(i, line * (i < 2) + f"write to ann{i}@mail.example now", "en", "web", *names) for i in range(4)],
                                 ", ".join(["doc_id long", "text string", "lang string", "source string", *(f"{n} string" for n in names)]))
    for job in (personal_data.redact, repeated_lines.remove_repeated_lines, languages.accepted_documents, near_duplicates.without_near_duplicates):
        kept = job(docs)
        assert kept.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r)[4:16] for r in kept.collect()} == {tuple(names)}


def test_common_words_before_known_data_reveal_nothing(spark):
    # Invented addresses and part numbers.
    rows = [(i, f"we met the person{i}@mail.example at the gate of the old town") for i in range(8)] + [(90, "look at the AB-12345-X today")]
    found = rows_of(personal_data.report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[90]["spans"] == "" and found[3]["n_email"] == 1


def test_places_of_contexts_are_all_their_places(spark):
    texts = ["the cat, the dog: the cat,  the end", "The cat sat; the\ncat ran", None, "", "key=a key=b key= c"]
    wanted = {"the ": 5, "key=": 2, "key= ": 1, "the cat, ": 1, "the dog: ": 1, "cat sat; ": 1, "absent ": 0}
    contexts = spark.createDataFrame([(x,) for x in wanted], "context string")
    docs = spark.createDataFrame([(x,) for x in texts], "text string").repartition(2)
    found = {r.context: r.places for r in personal_data._places(docs, contexts).collect()}
    assert found == {x: n for x, n in wanted.items() if n}


def test_quality_counts(docs):
    found = rows_of(quality.judge(docs))
    for i, text in enumerate(texts()):
        words, text = re.findall(WORD, text or ""), text or ""
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else {}
        repeated = len({k + j for k, w in enumerate(windows) if seen.get(w, 1) > 1 for j in range(8)})
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated), i
        assert r["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_lines_that_a_host_repeats_do_not_count(spark):
    letters = lambda seed, n: long_text(seed, n).translate(str.maketrans("0123456789", "abcdefghij"))  # as numbers count as alike
    menu = letters(99, 40)
    rows = [(i, f"{menu}\n{letters(i, 25)}", "a") for i in range(12)] + [(50, f"{menu}\n{letters(50, 25)}", "b")]
    kept = rows_of(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_docs=10))
    assert [i for i, r in kept.items() if r["kept"]] == [50]
    assert kept[0]["n_frequent_words"] == 40 and kept[50]["n_frequent_words"] == 0


def test_repeated_passages_go_where_they_occur_later(spark):
    rows = [(1, "a\nb\nc\nd\nnew 1"), (2, "start\nb\nc\nd\nend"), (3, "a\nb\nother"), (4, "a\nb\nc\nd\nnew 1"), (5, None), (6, "b\nc")]
    found = rows_of(repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r["text"], r["n_removed_lines"]) for i, r in found.items()} == {
        1: (rows[0][1], 0), 2: ("start\nend", 3), 3: (rows[2][1], 0), 4: ("", 5), 5: (None, 0), 6: ("b\nc", 0)}


@pytest.mark.parametrize("seed", range(3))
def test_repeated_lines_are_those_of_all_windows(spark, seed):
    rng = np.random.default_rng(seed)
    texts = [None, "", " ", "a\n\n"] + ["\n".join(rng.choice(["a", "b", "c d", "e", "", " "], rng.integers(1, 12))) for _ in range(60)]
    lines = [[] if text is None else text.split("\n") for text in texts]
    windows = [(tuple(own[i:i + 3]), doc, i) for doc, own in enumerate(lines) for i in range(max(len(own) - 2, min(1, len(own))))]
    seen, gone = set(), set()
    for window, doc, i in windows:
        if "".join(window).strip():
            if window in seen:
                gone |= {(doc, i + k) for k in range(len(window))}
            seen.add(window)
    want = {doc: (texts[doc] and "\n".join(line for i, line in enumerate(own) if (doc, i) not in gone), sum(at == doc for at, _ in gone))
            for doc, own in enumerate(lines)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = rows_of(repeated_lines.remove_repeated_lines(rows))
    assert {i: (r["text"], r["n_removed_lines"]) for i, r in found.items()} == want and gone


def test_repeated_passages_on_one_line_and_short_copies_go(spark):
    sentences = [" ".join(f"{word}{i}" for i in range(20)) + "." for word in ("a", "b", "c", "d")]
    line, plain = " ".join(sentences), long_text(8, 60)
    rows = [(1, f"x\n{line}\ny"), (2, f"p\n{line}\nq"), (3, f"New. {' '.join(sentences[1:])} More."), (4, plain), (5, f"r\n{plain}\ns"),
            (6, "short text"), (7, "short text"), (8, "short text\nand more")]
    found = rows_of(repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r["text"], r["n_removed_lines"]) for i, r in found.items()} == {
        1: (rows[0][1], 0), 2: ("p\nq", 1), 3: ("New. More.", 1), 4: (plain, 0), 5: ("r\ns", 1), 6: ("short text", 0), 7: ("", 1), 8: (rows[7][1], 0)}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_are_the_tokenizer_s(docs, tokenizer):
    found = rows_of(token_counts.count_tokens(docs))
    for i, text in enumerate(texts()):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 2048), i


def test_packing_holds_every_token_once(docs, tokenizer):
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048
    for i, text in enumerate(texts()):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids) and p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)


def test_segmentation_restores_texts_and_ranks_cuts(docs):
    for r in segmentation.segment(docs).collect():
        assert r["restored"] and r["scores"] == sorted(r["scores"], reverse=True) and r["sizes"][0] == len(r["ids"])


def test_the_best_cuts_are_those_of_all_cuts():
    pieces = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(word):
        if not word:
            yield 0.0
        for end in range(1, len(word) + 1):
            score = pieces.pieces.get(word[:end], (pieces.unknown if end == 1 else None,))[0]
            if score is not None:
                yield from (score + rest for rest in every(word[end:]))
    for word in ("▁internat", "▁aaaa", "▁x一y", "▁", "▁▁▁▁a"):
        assert [s for s, _ in pieces.cuts(word, 5)] == pytest.approx(sorted(every(word), reverse=True)[:5])


def test_every_one_of_the_best_cuts_is_returned(spark):
    pieces = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = list(enumerate([None, "", "internationally", "the cat sat, internationally!", "x\u4e00y  z", "a", *texts()[9:12]]))
    for r in segmentation.segment(spark.createDataFrame(rows, "doc_id long, text string"), n=4).collect():
        cuts, text = [r["ids"], *r["others"]], rows[r["doc_id"]][1] or ""
        assert r["restored"] and [len(ids) for ids in cuts] == r["sizes"] and len(set(map(tuple, cuts))) == len(cuts) == len(r["scores"])
        assert all(pieces.decode(np.array(ids, np.int32)) == text for ids in cuts)
        if 0 < len(text) < 40:
            whole = pieces.cuts("\u2581" + text.replace(" ", "\u2581"), 4)
            assert r["scores"] == pytest.approx([score for score, _ in whole], rel=1e-12)
            assert len({score for score, _ in whole}) < len(whole) or cuts == [ids for _, ids in whole]


def test_the_best_cuts_of_runs_of_spaces(spark):
    pieces = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = list(enumerate(["a   b", "  a b", "x    ", " ", "   ", "a  b   c", "if x:\n     y"]))
    for r in segmentation.segment(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        whole = pieces.cuts("▁" + rows[r["doc_id"]][1].replace(" ", "▁"), 3)
        assert r["restored"] and r["scores"] == pytest.approx([score for score, _ in whole], rel=1e-12)
        assert r["sizes"][0] == len(r["ids"]) == len(whole[0][1])
        if r["doc_id"] == 4:
            assert len(r["ids"]) == 1  # the vocabulary has a piece for four spaces


def cut_here(rows):
    """The batches that a task makes of ``rows``, made in this process."""
    docs = Mock()
    segmentation.segment(docs)
    cut = docs.select.return_value.mapInArrow.call_args[0][0]
    return cut([pa.record_batch({"doc_id": range(len(rows)), "text": pa.array(rows, pa.string())})])


def test_words_cut_together_are_cut_as_each_alone():
    pieces = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(7)
    # Made-up words, with characters that have no piece.
    letters = "\u2581\u2581aeibst.,\n1\0\u4e00\u4e02\U0001f600\u00e9"
    words = ["".join(letters[i] for i in rng.integers(0, len(letters), n)) for n in rng.integers(1, 40, 2000)]
    words += ["\u2581internationally", "\u2581" * 20, "", "x"]
    ids, sizes, scores, gaps = pieces.lattice.cuts(words)
    for word, cut, score, gap in zip(words, np.split(ids, np.cumsum(sizes)), scores, gaps):
        (best, expected), *others = pieces.cuts(word, 2)
        assert (cut.tolist(), score, gap) == (expected, best, best - others[0][0] if others else np.inf)


def test_new_words_are_not_searched_one_by_one(monkeypatch):
    pieces = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces.forget()
    searched, search = [], pieces.cuts
    monkeypatch.setattr(pieces, "cuts", lambda word, n: searched.append(word) or search(word, n))
    rows = [" ".join(f"new{i}word{k}" for k in range(500)) for i in range(10)]
    assert all(r["restored"] for batch in cut_here(rows) for r in batch.to_pylist())
    assert len(searched) < 100


def test_words_are_dropped_by_size_without_changing_cuts(monkeypatch):
    pieces = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(6)
    rows = [f"the same words and {'x'.join(map(str, rng.integers(0, 10, 40)))} " * 2 for _ in range(60)] + ["the end", None]
    monkeypatch.setattr(segmentation, "SPELLED", 300)
    expected = [r for batch in cut_here(rows) for r in batch.to_pylist()]
    pieces.forget()
    monkeypatch.setattr(segmentation, "REMEMBERED", 1000)
    found = []
    for row in rows:
        found += [r | {"doc_id": len(found)} for batch in cut_here([row]) for r in batch.to_pylist()]
        assert pieces.known.nbytes <= 1000
    assert found == expected and "\u2581the" in pieces.known.to_pylist()
    pieces.forget()


def test_memory_for_cuts_does_not_grow_with_the_batch():
    rows = ["some words of a text that goes on and on " * 200] * 500
    list(cut_here(rows[:1]))
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in cut_here(rows)) == 500
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and length(text) > 200")
    held_out = F.col("doc_id") % 4 == 0
    rows = docs.where(held_out).select("doc_id", "text", "lang", F.lit(None).cast("string").alias("declared"),
                                       F.lit("").alias("suffix"), F.col("source").alias("host"))
    found = languages.identify(rows, languages.fit(docs.where(~held_out)))
    assert found.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.9


def test_language_is_the_product_of_all_evidence(spark):
    """Every posterior, worked out row by row from the text, its declared language, its host and the host's suffix."""
    words = {"x": "bada gado daba", "y": "kiti piki tipi", "z": "bada piki soso"}
    rng = np.random.default_rng(5)
    text = lambda lang, n: " ".join(rng.choice(words[lang].split(), n))
    langs, table = languages.fit(spark.createDataFrame([(lang, text(lang, 50)) for lang in words for _ in range(5)], "lang string, text string"))
    rows = [(i, text("xyyz"[i % 4], 1 + i % 3), [None, "x", "Y"][i % 3], ["", "net"][i % 2], [None, "a", "b"][i // 2 % 3]) for i in range(60)]
    rows += [(60, None, "x", "net", "a"), (61, "12 !", None, None, "c"), (62, "", "y", "net", None)]

    def likelihood(text):
        data = re.sub("[^a-z]+", " ", text or "").encode()
        grams = [(a * 961 + b * 31 + c) * 2654435761 % 2**32 >> 17 for a, b, c in zip(data, data[1:], data[2:])]
        sums = languages.WEIGHT * np.array([sum(float(row[g]) for g in grams) for row in table])
        return sums - sums.max(), len(grams)

    evidence = {i: (*likelihood(text), (declared or "").lower(), suffix or "", host or "") for i, text, declared, suffix, host in rows}
    counts = lambda fits: sum((np.eye(3)[np.argmax(e[0])] for e in evidence.values() if e[1] and fits(e)), np.zeros(3))
    smooth = lambda own, wider: (own + languages.PRIOR_ROWS * wider) / (own.sum() + languages.PRIOR_ROWS)
    everything, found = counts(lambda e: True), rows_of(languages.identify(
        spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, host string"), (langs, table)))
    for i, (score, n, declared, suffix, host) in evidence.items():
        known = counts(lambda e: e[3:] == (suffix, host)).sum() > 0
        wider = smooth(counts(lambda e: e[3] == suffix), smooth(everything, np.full(3, 1 / 3)))
        prior = smooth(counts(lambda e: e[3:] == (suffix, host)), wider) if known else np.ones(3)
        weight = np.exp(score) * prior * (counts(lambda e: e[2] == declared) + 1) / (everything + languages.PRIOR_ROWS)
        assert found[i]["language"] == langs[np.argmax(weight)], i
        assert found[i]["probability"] == pytest.approx(weight.max() / weight.sum()), i
        assert found[i]["accepted"] == (n > 0 and weight.max() >= 0.5 * weight.sum()), i
