"""The corpus operators on small tables, against direct computations and round trips.

All texts are made up for the test, the insults and the deliberately misspelled ones included.
"""

from __future__ import annotations

import random
import re
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from isp_analytics.llm import jobs
from isp_analytics.llm.bpe import BytePairCodec, decode_documents, encode_documents, worker_codec
from isp_analytics.llm.cap_filters import MOST_WORDS, ProductCode, near_duplicate_vectors
from isp_analytics.llm.components import connected_components
from isp_analytics.llm.html_text import extract_main_text, main_text
from isp_analytics.llm.lines import edited_words, near_equal, repeated_lines, segment_keys, text_lines, within_edits
from isp_analytics.llm.ngram_join import set_keys, similar_document_groups
from isp_analytics.llm.packing import pack_documents
from isp_analytics.llm.passages import remove_passages, repeated_passages
from isp_analytics.llm.permutation_index import nearest_neighbours
from isp_analytics.llm.sharding import balanced_shards
from isp_analytics.llm.toxicity import Lexicon, LexiconAutomaton, learn_lexicon, score_toxicity, toxicity_score

#: Extra columns have names that the operators use inside.
DOCS = "doc_id long, text string, key long, item string, version string, size int"


def documents(spark, texts):
    """One row per text; a text may come with its own id."""
    rows = [text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)]
    return spark.createDataFrame([(doc_id, text, 1, "x", "y", 2) for doc_id, text in rows], DOCS)


def words(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefgh") for _ in range(6)) for _ in range(count)]


def distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for n, char in enumerate(first, 1):
        above, row[0] = row[0], n
        for m, other in enumerate(second, 1):
            above, row[m] = row[m], min(above + (char != other), row[m] + 1, row[m - 1] + 1)
    return row[-1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1000)] + [(2000, 2001), (7, 7)], "a long, b long")
    parts = {row.node: row.component for row in connected_components(links, "a", "b").collect()}
    assert parts == {**dict.fromkeys(range(1001), 0), 2000: 2000, 2001: 2000}


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {n // 3}" if n < 60 else f"single {n}" for n in range(400)] + [None, "", (5, "again"), (5, "again")]
    rows = balanced_shards(documents(spark, texts), 4).collect()
    assert sorted(len([r for r in rows if r.shard == s]) for s in range(4)) == [101] * 4
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(101))
    places = {}
    for row in rows:
        places.setdefault((row.text_crc32, row.size), set()).add(row.shard)
    assert all(len(shards) == 1 for shards in places.values())
    assert {r.size for r in rows if r.doc_id in (400, 401)} == {1}
    assert not balanced_shards(documents(spark, [])).collect()


def test_a_group_of_copies_larger_than_a_shard_fills_several(spark):
    rows = balanced_shards(documents(spark, ["same" if n % 3 == 0 else str(n) for n in range(900)]), 8).collect()
    held = sorted(len([r for r in rows if r.shard == s and r.size == 5 and r.text_crc32 == zlib.crc32(b"same")]) for s in range(8))
    assert sum(held) == 300 and sum(held[-4:]) > 280


def test_document_groups_equal_a_comparison_of_all_pairs(spark):
    texts = [None, "", "  \n", "one", "ONE", "one two", (3, "one")]
    for group in range(4):
        base = words(group, 60)
        for copy in range(20):
            changed = list(base)
            for place in random.Random(copy).sample(range(60), copy % 4):
                changed[place] = f"other{group}{copy}{place}"
            texts.append(" ".join(changed))
    texts.append(" ".join(words(99, 20_000)))
    docs = documents(spark, texts)
    sets, ids = [], [row.doc_id for row in docs.collect()]
    for row in docs.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets.append({tuple(found[n : n + 5]) for n in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = sorted((ids[n], len(sets[n]), min(i for i, g in zip(ids, group) if g == group[n])) for n in range(len(sets)))
    assert sorted(map(tuple, similar_document_groups(docs).collect())) == expected
    assert not similar_document_groups(documents(spark, [])).collect()


def test_small_sets_that_are_similar_always_share_a_key():
    chosen = np.random.default_rng(2)
    for n in range(20_000):
        larger = np.sort(chosen.integers(0, 2**64, 5 * (1 + n % 5), np.uint64))
        smaller = np.sort(chosen.permutation(larger)[: 4 * len(larger) // 5])
        assert np.intersect1d(set_keys(larger, 80), set_keys(smaller, 80)).size


def test_passages_are_cut_from_later_documents_only(spark):
    passage = " ".join(" ".join(words(n, 9)).capitalize() + "." for n in range(7))
    texts = [f"First start here. {passage} First end.", f"Second begins. {passage}\nSecond ends.", "Short one. Short one.", None, "", passage]
    docs = documents(spark, texts)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, texts[r.doc_id][r.start : r.stop], r.words, r.first_doc_id) for r in found} == {(1, passage, 63, 0), (5, passage, 63, 0)}
    left = {r.doc_id: r for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert [left[n].text for n in range(6)] == [texts[0], "Second begins. Second ends.", texts[2], None, "", ""]
    assert left[1].version == "y"
    assert not repeated_passages(documents(spark, [])).collect()


def test_passages_inside_sentences_are_found(spark):
    passage = words(50, 50)
    texts = [" ".join([*words(100 + n, 3 + n), *passage, *words(200 + n, 40 - n)]) for n in range(30)]
    found = {r.doc_id: r for r in repeated_passages(documents(spark, texts)).collect()}
    assert set(found) == set(range(1, 30))
    for doc_id, row in found.items():
        part = texts[doc_id][row.start : row.stop]
        assert part in " ".join(passage) and len(part.split()) == row.words >= 30 and row.first_doc_id < doc_id


def test_a_text_that_repeats_itself_keeps_its_first_part(spark):
    docs = documents(spark, [" ".join(["again"] * 100)])
    assert remove_passages(docs, repeated_passages(docs)).first().text.split() == ["again"] * 40


def test_lines_within_two_edits_are_found(spark):
    line = " ".join(words(5, 12))
    near, far = line[:10] + "Z" + line[11:40] + line[41:], line.replace("a", "z")
    docs = documents(spark, [f"Own line of the first\n{line}", f"{near}\nAnother line of its own", far, line, None, "", (3, line)])
    assert distance(line, near) == 2
    found = {(r.doc_id, r.start, r.stop, r.first_doc_id) for r in repeated_lines(docs).collect()}
    assert found == {(1, 0, len(near), 0), (3, 0, len(line), 0)}


def test_banded_distance_and_segments_equal_the_full_table():
    chosen = random.Random(1)
    for _ in range(3000):
        first = "".join(chosen.choice("abc") for _ in range(chosen.randint(0, 25)))
        second = list(first)
        for _ in range(chosen.randint(0, 4)):
            second[chosen.randint(0, len(second)) : chosen.randint(0, len(second))] = chosen.choice(["a", "b", ""])
        second = "".join(second)
        edits = distance(first, second)
        for most in range(4):
            assert within_edits(first, second, most) == (edits <= most)


def edited_lines(count: int) -> list[str]:
    """Lines of 3 to 200 words in families, whose members differ by a few words and characters."""
    chosen, lines = random.Random(2), []
    while len(lines) < count:
        line = words(chosen.random(), chosen.choice([3, 6, 14, 15, 16, 17, 30, 60, 100, 200]))
        for _ in range(4):
            other = list(line)
            for _ in range(chosen.randint(0, 6)):
                at = chosen.randrange(len(other))
                other[at : at + chosen.randint(0, 1)] = chosen.choice([[], ["new"], [other[at] + "x"], [other[at][:3], other[at][3:]]])
                other = other or ["left"]
            lines.append(" ".join(other).strip())
    return lines


def test_nearly_equal_lines_share_a_key():
    lines = edited_lines(1200)
    owners, keys = segment_keys(lines)
    of = [set(keys[owners == n].tolist()) for n in range(len(lines))]
    near = [(n, m) for n in range(len(lines)) for m in range(n - n % 4, n) if near_equal(lines[n], lines[m]) and lines[n] != lines[m]]
    assert len(near) > 200 and all(of[n] & of[m] for n, m in near)
    for n, m in near:
        assert distance(lines[n].split(), lines[m].split()) <= edited_words(len(lines[n].split())) or distance(lines[n], lines[m]) <= 2


def test_long_lines_have_few_keys():
    lines = [" ".join(words(n, 100)) for n in range(50)]
    owners, _ = segment_keys(lines)
    assert 5 <= np.bincount(owners).min() and np.bincount(owners).mean() < 16


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    lines = edited_lines(160)
    random.Random(3).shuffle(lines)
    texts = ["\n".join(lines[n : n + 4]) for n in range(0, len(lines), 4)]
    places = [(doc_id, start, stop) for doc_id, text in enumerate(texts) for start, stop in text_lines(text)]
    first = list(range(len(places)))
    parts = [texts[doc_id][start:stop] for doc_id, start, stop in places]
    for n, m in combinations(range(len(places)), 2):
        if first[n] != first[m] and (parts[n] == parts[m] or near_equal(parts[n], parts[m])):
            low, high = sorted((first[n], first[m]))
            first = [low if root == high else root for root in first]
    expected = {(*place, places[root][0]) for n, (place, root) in enumerate(zip(places, first)) if root != n}
    assert expected and {(r.doc_id, r.start, r.stop, r.first_doc_id) for r in repeated_lines(documents(spark, texts)).collect()} == expected


def test_a_changed_word_in_a_long_line(spark):
    line = words(6, 2000)
    big = 2**60 + 1
    docs = documents(spark, [(None, "beside it"), (big, " ".join(line)), (big + 1, " ".join([*line[:900], "changed", *line[901:]]))])
    assert [(r.doc_id, r.start, r.first_doc_id) for r in repeated_lines(docs).collect()] == [(big + 1, 0, big)]
    assert not repeated_lines(documents(spark, [])).collect()


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = jobs.default_tokenizer()
    library, codec = Tokenizer.from_file(path), BytePairCodec(open(path, encoding="utf-8").read())
    parts = ["a", "the", " ", "  ", "\n", "'ll", "1", "²", "é", "日本", " ", "\x1c", "😀", "<|endoftext|>", "!!!", "_"]
    texts = ["".join(random.Random(n).choices(parts, k=n % 12)) for n in range(2000)]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    rows = {r.doc_id: r for r in decode_documents(encode_documents(documents(spark, [*texts[:50], None]), path), path).collect()}
    assert [rows[n].text for n in range(51)] == [*texts[:50], ""]


def test_encoding_many_texts_at_once_equals_the_library():
    path = jobs.default_tokenizer()
    library, codec = Tokenizer.from_file(path), worker_codec(open(path, encoding="utf-8").read())
    parts = ["a", "the", " ", "  ", " b", "\n", "'ll", "1", "²", "é", "日本", "\xa0", "\x1c", "😀", "<|endoftext|>", "!!!", "_"]
    texts = ["".join(random.Random(n).choices(parts, k=n % 12)) for n in range(3000)]
    for start in range(0, len(texts), 500):
        found = codec.encode_all(texts[start : start + 500])
        assert [ids.tolist() for ids in found] == [library.encode(text, add_special_tokens=False).ids for text in texts[start : start + 500]]
    assert codec.numbers
    codec.forget()
    assert not codec.numbers and not codec.ids.size and codec.encode_all(["a the"])[0].tolist() == library.encode("a the").ids


def test_misspelled_terms_and_quotations():
    weights = LexiconAutomaton(Lexicon({"scoundrel": 0.65, "rogue": 0.65}, {"villain": 0.65}, frozenset({"vogue"})))
    assert weights["scoundrel"] == weights["villainous"] == 0.65
    assert 0 < weights["scuondrel"] < weights["scoundrell"] < 0.65
    assert weights["vogue"] == weights["round"] == 0
    abuse = "you scoundrel and rogue of a villainous kind"
    assert toxicity_score(abuse, weights) >= 0.7 > toxicity_score(f'he wrote "{abuse}" once', weights)
    assert toxicity_score("", weights) == 0


def test_terms_are_learned_from_labels(spark):
    rows = []
    for n in range(300):
        text = words(n, 40)
        if n % 5 == 0:
            text[n % 37], text[(n * 7) % 37] = "scoundrel", "rogue"
        rows.append((" ".join(text), int(n % 5 == 0)))
    lexicon = learn_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    assert set(lexicon.words) == {"scoundrel", "rogue"} and not lexicon.stems
    scored = score_toxicity(documents(spark, ["scoundrel rogue", "plain", None, ""]), lexicon).collect()
    assert [r.score >= 0.7 for r in sorted(scored, key=lambda r: r.doc_id)] == [True, False, False, False]
    assert learn_lexicon(spark.createDataFrame([], "text string, toxic int")) == Lexicon()


def vectors(spark, rows):
    return spark.createDataFrame([(n, None if v is None else [None if x is None else float(x) for x in v]) for n, v in rows], "vec_id long, embedding array<float>")


ODD_VECTORS = [(900, None), (901, [0.0] * 32), (902, [None] + [1.0] * 31), (903, [float("nan")] + [1.0] * 31), (904, [float("inf")] * 32)]


def test_neighbours_against_all_cosines(spark):
    data = np.random.default_rng(0).standard_normal((600, 32)).astype(np.float32)
    data[10] = data[20] = data[0]
    table = vectors(spark, [*enumerate(data.tolist()), *ODD_VECTORS])
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        cosines = unit @ unit[query]
        cosines[query] = -2
        best = sorted(range(600), key=lambda n: (-round(cosines[n], 12), n))[:5]
        mine = [r for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(mine) == 5 and all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in mine)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 60
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0][:2] == [10, 20]


def test_vector_groups_against_all_cosines(spark):
    chosen = np.random.default_rng(1)
    data = chosen.standard_normal((400, 32))
    data[300:] = data[:100] + 0.15 * chosen.standard_normal((100, 32))
    data[5] = data[4]
    data = data.astype(np.float32)
    rows = {r.vec_id: r for r in near_duplicate_vectors(vectors(spark, [*enumerate(data.tolist()), *ODD_VECTORS])).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [rows[n].n_links for n in range(400)] == (linked.sum(axis=1) - 1).tolist()
    assert all(rows[n].component_id == np.flatnonzero(linked[n])[0] for n in range(100, 300))
    assert all((rows[n].n_links, rows[n].component_id, rows[n].kept) == (0, n, True) for n, _ in ODD_VECTORS)


def test_similar_vectors_share_a_cap_of_the_largest_code():
    chosen, code, missed = np.random.default_rng(3), ProductCode(64, MOST_WORDS), 0
    for _ in range(8):
        first, other = np.linalg.qr(chosen.standard_normal((250, 64, 2)))[0].transpose(2, 0, 1)
        second = 0.9 * first + 0.19**0.5 * other
        missed += sum(not np.intersect1d(a, b).size for a, b in zip(code.caps(first), code.caps(second)))
    assert missed <= 8


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><header>Site</header><div id="cookie-notice"><p>We use cookies, fine?</p></div>
    <main><div class="content"><h1>Title &amp; more</h1><p>First paragraph, with te<b>xt</b>. And   more.<p>Second.<form>Sign up</form></div>
    <div class="comments"><p>Nice article, thank you very much for it!</p></div></main><footer>(c)</footer></body></html>"""
    assert main_text(page) == "Title & more First paragraph, with text. And more. Second."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


def test_text_beside_the_longest_part_belongs_to_the_article():
    long = "A sentence of the longest part, which has some words. " * 8
    for part in (f"<section><h2>Part</h2><p>{long}</p><p>{long}</p></section>", f"<ul><li>{long}</li><li>{long}</li></ul>"):
        for outer in ("article", "div"):
            page = f"<body><nav>Menu</nav><{outer}><h1>Title</h1><p>The lead of it.</p>{part}<p>The end.</p></{outer}></body>"
            text = main_text(page)
            assert text.startswith("Title The lead of it. ") and text.endswith(" The end.") and text.count(long.strip()) == 2


def test_names_do_not_remove_parts_that_read_like_an_article():
    text = "The share of the market grew, as the related work shows, and we discuss here why that is so."
    page = f"""<body><div class="page with-sidebar"><div class="sidebar"><p>Latest news</p><p>Archive</p></div>
    <h2 id="related-work">Related work</h2><p>{text}</p><section id="discussion"><h2 id="market-share">Market share</h2><p>{text}</p></section>
    <div class="related"><a href="/a">More of this</a></div><div class="comments"><p>{text}</p></div></div></body>"""
    assert main_text(page) == f"Related work {text} Market share {text}"
    assert main_text(f'<body><div class="no-ads"><h1>Title</h1><p>{text}</p><div class="ad">{text}</div></div></body>') == f"Title {text}"


def test_words_in_values_forms_around_the_page_and_headers_of_articles(spark):
    text = "The river rose again in spring, and the town, which had waited for months, was not ready for it."
    pages = [
        f'<body><article><h1>River</h1><section data-title="the hidden cost"><p>{text}</p></section><p hidden>Secret.</p><p aria-hidden="true">x</p></article></body>',
        f'<body><form action="/page"><nav>Menu</nav><div><h1>River</h1><p>{text}</p><p>{text}</p><input value="x"></div></form><form><p>Sign up</p></form></body>',
        f"<body><header>Site name</header><article><header><h1>River</h1><p>What happened.</p></header><p>{text}</p></article></body>",
        None, "", "<nav>Menu</nav>",
    ]
    rows = spark.createDataFrame([(n, "u", page, "x") for n, page in enumerate([*pages, pages[0]])], "page_id long, url string, html string, text string")
    found = {row.page_id: row for row in extract_main_text(rows).collect()}
    assert [found[n].text for n in range(7)] == [f"River {text}", f"River {text} {text}", f"River What happened. {text}", "", "", "", f"River {text}"]
    assert found[0].n_chars == len(found[0].text) and not extract_main_text(rows.limit(0)).collect()


def test_packed_pieces_hold_every_token_once(spark):
    path = jobs.default_tokenizer()
    library = Tokenizer.from_file(path)
    texts = [" ".join(words(n, 1 + 37 * n % 900)) for n in range(40)] + [None, "", " ".join(words(1, 9_000))]
    pieces = pack_documents(documents(spark, texts), path).collect()
    for doc_id, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p.doc_tokens for p in mine} == {len(ids)}
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(piece.sequence_id, 0) == piece.offset
        sequences[piece.sequence_id] = piece.offset + len(piece.ids) // 4
    assert all(length <= 2048 and length & (length - 1) == 0 for length in sequences.values())
    assert not pack_documents(documents(spark, []), path).collect()


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
