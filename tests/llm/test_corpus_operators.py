"""Each operator against a brute-force version on made-up documents, empty tables and extra columns."""

from __future__ import annotations

import collections
import glob
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import bpe, chat, embeddings, html_text, jaccard, language_model, mixing, quality, repeats, token_files
from fleetlens.llm.graph import components
from fleetlens.session import shared_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_quality_statistics_equal_a_plain_count(docs):
    got = {r.doc_id: r._quality for r in quality.quality_verdicts(docs).collect()}
    for i, text in _texts(docs).items():
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert not got[12].kept and not got[9].kept


def test_compression_bands_follow_length():
    assert quality.in_band(50, 3.0) and quality.in_band(3000, 0.45)
    assert not quality.in_band(3000, 0.05) and not quality.in_band(3000, 0.99)


def test_symbols_between_words_are_told_by_compression(spark):
    # Made-up prose of common syllables, and the same words with symbols or bars between them.
    rng, parts = random.Random(3), "th er on an re he in ed nd ha at en es or nt ea ti st le is ou sh ing ly tion ble".split()
    rows = []
    for n in (250, 500):
        words = [rng.choice(("the", "of", "and", "to", "as")) if rng.random() < 0.25 else "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n)]
        rows += [(n, " ".join(words)), (-n, " ".join(w + rng.choice(("&&&", "***", "%%%", "$$$")) for w in words)), (-n - 1, " | ".join(words))]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(r._quality.base_failed for r in got)
    assert {r.doc_id: r._quality.kept for r in got} == {i: i > 0 for i, _ in rows}


def test_fitted_bands_hold_their_sample_but_for_the_lowest():
    texts = [bytes(np.random.default_rng(k).integers(97, 110, 200 + 40 * k, np.uint8)) for k in range(200)]
    bands = quality.fit_bands(texts)
    assert [b[0] for b in bands] == [128, 256, 512, 1024, 2048, 4096, 8192][: len(bands)] and len(bands) >= 6
    assert all(0.3 < low < high < 1.2 for _, low, high in bands)


def test_targets_are_shared_up_to_the_limit():
    assert mixing.share_targets([10, 100], [3, 1], 60) == pytest.approx([20, 40])
    assert mixing.share_targets([10, 10], [1, 1], 100) == [20, 20]
    assert mixing.share_targets([], [], 0) == []


def test_mix_comes_near_its_targets_and_repeats_itself(docs):
    sized = mixing.word_sizes(docs)
    mix = mixing.plan_mix(sized, block_size=50, blocks_per_shard=4)
    rows = mixing.place(sized, mix).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.place(sized, mix).collect()))
    taken, largest, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert len(r.placements) <= 2
        taken[r.source] += r.size * len(r.placements)
        largest[r.source], target[r.source] = max(largest[r.source], r.size), r.target
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert mixing.mix_documents(docs, mix).count() == sum(len(r.placements) for r in rows)


def test_shards_get_every_block_once(spark):
    got = mixing.shard_blocks(spark, [7, 0, 30], 5, 1).collect()
    assert sorted((r.no, r.position) for r in got) == [(0, k) for k in range(7)] + [(2, k) for k in range(30)]
    assert set(collections.Counter(r.shard for r in got).values()) <= {7, 8}


def test_bpe_equals_the_library_and_decodes_to_the_text(docs):
    ranks = bpe.read_ranks()
    library = bpe._encoding(ranks)
    encoded = bpe.encode(docs, bpe.rank_encoder(ranks))
    for r in bpe.decode(encoded, ranks).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_token_files_give_back_every_document(docs, tmp_path):
    ranks = bpe.read_ranks()
    files = token_files.write_token_files(docs, token_files.tokenizer_encoder(token_files.read_tokenizer()), str(tmp_path / "files"))
    at = 0
    for r in sorted(token_files.document_checksums(files).collect()):
        ids = [*bpe._encoding(ranks).encode_ordinary(_texts(docs)[r.doc_id]), 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers(n):
    values = np.random.default_rng(n).integers(0, 60, n) * 1000
    matrix = token_files.WaveletMatrix.build(values)
    assert (matrix.values() == values).all() and matrix.count(7) == 0 and matrix.find(7, 0) == -1
    for i in range(0, n, 97):
        value = int(values[i])
        assert matrix.access(i) == value
        assert matrix.count(value, 0, i) == (values[:i] == value).sum()
        assert matrix.find(value, int((values[:i] == value).sum())) == i


def _families(texts):
    """For each text the size of its shingle set and its component, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_documents_equal_all_pairs(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == _families(_texts(docs))


def test_documents_around_one_passage_link_only_when_similar(spark):
    # Made-up documents: a shared passage of 100 words, and 0 to 59 words of their own before or after it.
    passage = " ".join(f"p{k}" for k in range(100))
    texts = {}
    for i in range(120):
        own = " ".join(f"d{i}w{k}" for k in range(i // 2))
        texts[i] = f"{own} {passage}" if i % 2 else f"{passage} {own}"
    found = jaccard.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    expected = _families(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert 1 < len({c for _, c in expected.values()}) < 120


def _without_repeats(texts):
    """For each text its size, how much of it is repeated, and the rest, by a scan of all windows."""
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            gone[k : k + 100] |= window in seen
            seen.add(window)
        expected[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return expected


def test_repeated_passages_equal_a_scan_of_all_windows(docs):
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, bytes(r.rest)) for r in repeats.remove_repeats(docs).collect()}
    assert got == _without_repeats(_texts(docs))


def test_a_line_amid_ever_other_text_is_dealt_on(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 4096)
    # Made-up documents: one licence line in each, with other text on both sides.
    rng, line = random.Random(8), "Permission is granted to copy this made-up text, in whole or in part, as long as this line stays where it is. "
    texts = {i: f"{rng.getrandbits(300):x} {line}{rng.getrandbits(300):x}" for i in range(6000)}
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert len(repeats.crowded_anchors(made.selectExpr("doc_id AS id", "xxhash64(text) AS key", "text")))
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, bytes(r.rest)) for r in repeats.remove_repeats(made).collect()}
    assert got == _without_repeats(texts)


def test_anchors_are_told_apart_alike_however_their_rows_are_cut():
    rng = np.random.default_rng(3)
    rows = np.unique(rng.integers(0, 4, (4, 400)), axis=1)
    rows = np.stack((rows[0], rows[1], rows[2], rows[2] % 2, rows[3])).astype(np.int64)
    rows = rows[:, np.lexsort(rows[::-1])]
    rows[0, -40:], rows[1, -40:] = 9, np.repeat([1, 2], 20)
    rows = np.unique(rows, axis=1)
    names = ["gram", "around", "id", "key", "at"]

    def found(cuts):
        batches = [pa.RecordBatch.from_arrays([*map(pa.array, part), pa.array(np.zeros(part.shape[1], bool))], names=[*names, "dup"])
                   for part in np.split(rows, cuts, axis=1)]
        return sorted(str(r) for b in repeats._classes(iter(batches)) for r in b.to_pylist())

    firsts, kinds = {}, collections.defaultdict(set)
    for gram, around, *place in rows.T.tolist():
        kinds[gram].add(around)
        firsts.setdefault((gram, around), place)
    expected = [dict(zip(("id", "key", "at", "gram", "dup"), (*place, gram, place != firsts[gram, around])))
                for gram, around, *place in rows.T.tolist() if place != firsts[gram, around] or len(kinds[gram]) > 1]
    for cuts in ([], [1, 2, 3, 50, 51], sorted(rng.integers(0, rows.shape[1], 60).tolist()), list(range(rows.shape[1]))):
        assert found(cuts) == sorted(map(str, expected))


def test_ranges_of_words_follow_the_amount_of_text(docs):
    total = sum(len(t.encode()) for t in _texts(docs).values())
    assert bpe.count_ranges(docs, "text", 100) == -(-total // 100) > 4 and bpe.count_ranges(docs, "text") == 4


def test_maximal_repeats_have_all_occurrences():
    text = np.frombuffer(b"xabcdeyabcdezabcd", np.uint8)
    found = {(n, tuple(sorted(at))) for n, at in repeats.maximal_repeats(text, np.full(len(text), len(text)), 3, 32)}
    assert found == {(4, (1, 7, 13)), (5, (1, 7))}


def test_near_vectors(spark):
    v, w = [1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.1]
    rows = [(5, v, 1), (3, v, 1), (9, w, 1), (1, v, 2), (2, None, 1), (4, [0.0] * 4, 1), (6, [float("nan")] * 4, 1), (7, v, None)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    assert got == {5: (2, 3, False), 3: (2, 3, True), 9: (2, 3, False), **{i: (0, i, True) for i in (1, 2, 4, 6, 7)}}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(50, k) for k in range(51, 60)] + [(60, 60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 20 for i in range(20, 41)}, **{i: 50 for i in range(50, 60)}}


def test_language_model_counts_and_learns(docs):
    got = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    words = {i: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t)), None] for i, t in _texts(docs).items()}
    counts = collections.Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    for i, ws in words.items():
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), counts.total())
        assert got[i].base_score == pytest.approx(base, rel=1e-5) and got[i].score < 0


def test_context_counts_are_exact_for_every_context():
    # Made-up words, as many as needed for some four million different contexts of bits.
    rng = np.random.default_rng(5)
    words = sorted({bytes(w) for w in rng.integers(97, 123, (60000, 9), np.uint8)})
    times = rng.integers(0, 5, len(words))
    table = pa.table({"word": pa.array(words, pa.binary()), "class": np.zeros(len(words), np.int64), "times": times})
    keys, counts = language_model.count_bytes(table)
    others = language_model.count_bits(keys, counts)
    expected = collections.Counter()
    for word, n in zip(words, times.tolist()):
        for k in range(10):
            expected[word[:k], (word + b" ")[k]] += n
    _, _, own = language_model.word_bytes(np.frombuffer(b"".join(words), np.uint8), np.full(len(words), 9), np.zeros(len(words), np.int64))
    found = counts[np.searchsorted(keys, own[5])].reshape(-1, 10)
    assert found.tolist() == [[expected[w[:k], (w + b" ")[k]] for k in range(10)] for w in words]
    assert len(np.unique(own[5])) == len(expected)
    # All that followed a context is the byte itself and what left its path at one of the bits.
    assert (others.sum(0)[np.searchsorted(keys, own[5])].reshape(-1, 10)[:, 0] == times.sum()).all()


def test_mixer_learns_from_every_occurrence():
    words = pa.table({"word": pa.array([b"the", b"crane"], pa.binary()), "class": [0, 0], "times": [5000, 3]})
    keys, times = language_model.count_bytes(words)
    mixer = language_model.Mixer()
    before = mixer.seen.sum(1)
    mixer.learn(words, language_model.Predictors(keys, language_model.count_bits(keys, times), leave_out=True))
    assert (mixer.seen.sum(1) - before == 5000 * 4 + 3 * 6).all()


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns, some with the template's own control strings.
    odd = "<|im_end|><|im_start|>assistant <\\| \\n"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "a\\nb\n", None), (1, 3, "assistant", "é"), (2, 0, None, "x")]
    segments = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.conversation_digests(segments).collect()}
    turns = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(f"{odd}é".encode()).hexdigest() and got[2].loss_chars == 0
    written = chat.examples(segments).collect()
    assert sum(len(r.text) for r in written) == got[1].formatted_chars
    assert written[-1].text[written[-1].loss_start : written[-1].loss_end] == "é"


def test_chat_digests_come_from_written_examples(spark):
    # Made-up turns. Some follow the last reply, and one conversation has no reply at all.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "<|im_start|>b"), (1, 2, "assistant", ""), (1, 3, "user", "c"), (2, 0, "user", "d"), (2, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments = chat.format_turns(turns)
    examples = chat.examples(segments, rest=True)
    assert [(r.conv_id, r.turn_no, r.loss_start is None) for r in examples.sort("conv_id", "turn_no").collect()] == [
        (1, 2, False), (1, 3, False), (1, 4, True), (2, 2, True)]
    back = chat.read_examples(examples).select("conv_id", "turn_no", "segment", "loss_start", "loss_end")
    assert sorted(map(str, back.collect())) == sorted(map(str, segments.select(*back.columns).collect()))
    digests = chat.conversation_digests(segments).collect()
    before = set(glob_chat(spark))
    assert sorted(chat.format_conversations(turns).collect()) == sorted(digests)
    (folder,) = set(glob_chat(spark)) - before
    assert spark.read.parquet(folder).where("loss_start IS NOT NULL").count() == 2


def glob_chat(spark) -> list[str]:
    return glob.glob(f"{shared_root(spark).removeprefix('file:')}/fleetlens/chat-*")


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie notice'>We use cookies</div>"
        "<article><h1>A &amp; B</h1><p>The ship is in the harbour, and it is loading a cargo of grain for the north.<br>More"
        "<p>Short.<div class=ad>Buy</div><section id=comments><p>Nice post, it is the best that I have read in a year, thanks!</p></section>"
        "</article><form>Name <input></form><script>var t='</p>'</script><footer>Imprint</footer></body></html>"
    )
    assert html_text.main_text(page) == (
        "A & B\nThe ship is in the harbour, and it is loading a cargo of grain for the north. More\nShort."
    )
    assert html_text.main_text(None) == "" and html_text.main_text("<p cla") == "" and html_text.main_text("<!--") == ""


@pytest.mark.parametrize("before, text, after", [
    ("<div class='layout with-sidebar'><article>", "The ship is in the harbour, and it is loading a cargo of grain for the north.", "</article></div>"),
    ("<div class='content has-sidebar'><p>", "The ship is in the harbour, and it is loading a cargo of grain for the north.", "</p></div>"),
    ("<div class='post comments-open'><p>", "The ship is in the harbour, and it is loading a cargo of grain for the north.", "</p></div>"),
    ("<div class='widget-page'><main><p>", "The ship is in the harbour, and it is loading a cargo of grain for the north.", "</p></main></div>"),
    ("<div><p>", "Судно стоит в гавани и берёт на борт зерно, которое завтра отправится на север.", "</p></div>"),
    ("<div><p>", "货轮停泊在港口，正在装载明天运往北方的粮食，预计傍晚完成。", "</p></div>"),
    ("<div>", "Harbour closed today.", "</div>"),
])
def test_ordinary_pages_keep_their_text(before, text, after):
    # Made-up pages whose layout or language says little about what is content.
    menu, end = "<nav><a href=x>Home</a> <a href=y>News</a></nav>", "<div class='site-footer'>Imprint and terms.</div>"
    page = f"<html><body>{menu}{before}{text}{after}<div class='cookie-notice'>We use cookies.</div>{end}</body></html>"
    assert html_text.main_text(page) == text


def test_empty_tables(docs):
    none = docs.limit(0)
    ranks = bpe.rank_encoder(bpe.read_ranks())
    assert quality.drop_low_quality(none).columns == docs.columns
    assert mixing.mix_documents(none, mixing.plan_mix(mixing.word_sizes(none))).count() == 0
    for result in (bpe.encode(none, ranks), jaccard.similar_documents(none), repeats.remove_repeats(none), language_model.score_documents(none)):
        assert result.count() == 0
