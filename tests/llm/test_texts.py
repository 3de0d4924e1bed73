"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm import bpe, extraction, language, repeats, simhash

DOCS = "doc_id long, text string, lang string, id string, score string"
# Made-up texts: repeated rows, copies, null, empty, no letters, other scripts and a very long one.
TEXTS = [None, "", " \n\t ", "12 + 34 = ?", "one", "One TWO", "日本語のテキスト。" * 40, "x" * 5000, "a b c d e f " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=150)) for _ in range(12)]
    shared = " ".join(rng.choices(words, k=110))
    texts = TEXTS + prose + prose[:3] + [prose[4] + " " + shared, shared + " é " + prose[5][:200], prose[6][:-9] + "changed"]
    rows = [(i, t, "x", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10]], DOCS), [*texts, texts[10]]


def without_repeats(texts, length):
    """Bytes, removed bytes, removed runs and the digest of the rest for each text, from a count of all its windows."""
    data, seen, found = [(t or "").encode() for t in texts], {}, []
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - length + 1):
            if seen[d[at:at + length]] > 1:
                gone[at:at + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found.append((len(d), int(gone.sum()), runs, hashlib.md5(kept).hexdigest()))
    return found


def test_repeats_match_brute_force(docs):
    df, texts = docs
    expected = [(i if i < len(texts) - 1 else 10, *row) for i, row in enumerate(without_repeats(texts, 400))]
    found = repeats.remove_repeats(df, "doc_id")
    assert {"id", "score"} <= set(found.columns)
    rows = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in found.collect()]
    assert sorted(rows) == sorted(expected)


@pytest.mark.parametrize("length", [400, 37])
def test_repeats_between_different_neighbours(spark, length):
    """Passages just under, at and over the length, each within texts that share nothing else."""
    rng = random.Random(length)

    def letters(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    passages = [letters(length + more) for more in (-1, 0, 1, 2, length // 16, length // 2, 2 * length)]
    texts = []
    for passage in passages * 3:
        cut = rng.randint(0, len(passage) // 3)
        texts.append(letters(rng.randint(0, length)) + passage[cut * rng.randint(0, 1):] + letters(rng.randint(0, length)))
    texts += [letters(9) + passages[-1] + letters(5) + passages[-1][length // 2:], passages[-1][3:length + 4]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest())
            for r in sorted(repeats.remove_repeats(df, "doc_id", length=length).collect(), key=lambda r: r.doc_id)]
    assert rows == without_repeats(texts, length)
    assert 0 < sum(r[1] for r in rows) < sum(r[0] for r in rows)


def test_near_duplicates_match_brute_force(docs):
    df, texts = docs
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(df, "doc_id").collect()}
    prints = [simhash.fingerprint(t or "", 3) for t in texts[:-1]]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert found == {(i, p): g for i, (p, g) in enumerate(zip(prints, group))}
    assert prints[0] == prints[1] == prints[2] == 0
    assert simhash.fingerprint("A b C", 3) == simhash.fingerprint("a\tB  c", 3)


def test_trie_walk_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 400, np.uint64)
    values = np.unique(np.r_[values, values ^ np.uint64(3), values ^ np.uint64(1 << 40)])
    i, j = simhash.trie_links(values, values, 2, True)
    near = np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1)
    assert sorted(zip(np.minimum(i, j), np.maximum(i, j))) == sorted(zip(*np.nonzero(near)))


def test_tokens_match_the_library_and_decode_to_the_text(docs):
    df, texts = docs
    ranks = bpe.read_ranks()
    rows = bpe.decode(bpe.encode(df, ranks), ranks).collect()
    encoding = bpe._encoding(ranks)
    assert isinstance(encoding, tiktoken.Encoding)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    mixed = "It's 3 o'clock,  isn't it? Ça va\n\n  bien… 12ab" * 50
    cut = list(bpe.pieces(mixed, 40))
    assert len(cut) > 20 and "".join(cut) == mixed
    assert [i for p in cut for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(mixed)


def test_long_runs_of_white_space(monkeypatch):
    encoding = bpe._encoding(bpe.read_ranks())
    run = " " * 3_000_000
    for text, parts in ((run, [run]), (run + "a", [run[1:], " a"]), ("a" + run, ["a", run]), (f"a{run}\n1", ["a", run, "\n", "1"])):
        ids = np.frombuffer(bpe.encode_text(encoding, text), "<u4").tolist()
        assert ids == [i for p in parts for i in encoding._encode_single_piece(p)]
        assert encoding.decode_bytes(ids) == text.encode()
    monkeypatch.setattr(bpe, "_LONG_SPACE", bpe.regex.compile(r"\s{3,}+"))
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices(["a", "'s", "1", "-", " ", "  ", "\n", "\t  ", "\u3000", "\x1f"], k=12))
        assert np.frombuffer(bpe.encode_text(encoding, text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_languages_of_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_languages(table.where("doc_id % 5 != 0"), "doc_id")
    rows = language.identify_languages(table.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(docs, spark):
    df, _ = docs
    model = language.fit_languages(df, "doc_id")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(df, model).collect()}
    assert [found[i] for i in range(5)] == ["und", "und", "und", "und", "x"]
    alone = language.score_texts(model, ["one"])[1][0]
    assert language.score_texts(model, ["zzz", "one", ""])[1][1] == alone
    empty = language.fit_languages(df.where("false"), "doc_id")
    assert {r.lang_pred for r in language.identify_languages(df, empty).collect()} == {"und"}


def test_empty_tables(docs):
    none = docs[0].where("false")
    assert repeats.remove_repeats(none, "doc_id").count() == 0
    assert simhash.near_duplicates(none, "doc_id").count() == 0


# A made-up page with an unclosed tag, notices and reader comments.
PAGE = """<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href=/>Home</a></header><div id="cookie-notice">We use cookies.</div><main><h1>Tea &amp; cake</h1>
<p>First <b>par</b>t,<br>with a <a href=x>link</a>.<p>Short.</p><div class="ad">Buy!</div><p>Last&nbsp; one.</p>
<section class="comments"><article><p>I like it.</p></article></section></main>
<form><label>Mail</label></form><footer>&copy; me</footer>"""


def test_main_text(spark):
    assert extraction.main_text(PAGE) == "Tea & cake\nFirst part, with a link.\nShort.\nLast one."
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "< no markup")], "page_id int, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(df).collect()}
    assert found[2] == found[3] == "" and found[1].startswith("Tea")


def test_only_skipped_elements_are_left_out():
    for tag in ("<svg-icon></svg-icon>", "<button-group>", "<title-bar>", "<svg/>", "<svg class='a' />", "<svg>", "<button>", "<SELECT>",
                "<object data=x>", "<template>", "<svg><text>no</text></svg>", "<button>no</button>", "<Button class='>'>no</button >"):
        page = f"<article><p>One.</p>{tag}<p>Two.</p></article>"
        assert extraction.main_text(page) == "One.\nTwo.", tag
    assert extraction.main_text("<article><p>One.<button><p>Two.<button>no</button></article>") == "One.\nTwo."
    assert extraction.main_text("<article><p>One.<svg/><p>Two.<svg>no</svg></article>") == "One.\nTwo."


def test_marks_on_any_block():
    for marked in ('<p class="ad">Buy!</p>', '<p class="ad">Buy!', '<h2 class="newsletter">Join us</h2>', '<h2 id=newsletter>Join<h3>',
                   '<ul><li class="comment"><p>I like it.</p><ul><li>Me too.</li></ul>So do I.</li></ul>',
                   '<table><tr class="sponsored"><td>Buy</td><td>now!</td></table>', '<dl><dt class="ad">Buy<dd class="ad">now!</dl>'):
        page = f"<html class='no-sidebar'><article><h1 class='page-header'>Tea</h1><p>One.</p>{marked}<p>Two.</p></article>"
        assert extraction.main_text(page) == "Tea\nOne.\nTwo.", marked
    listed = "<article><ul><li class=ad>Buy!<li>One.<li>Two.</ul><table><tr><td class=ad>Buy!<td>Three.<tr><td>Four.</table></article>"
    assert extraction.main_text(listed) == "One.\nTwo.\nThree.\nFour."


LONG = "Tea is made from the leaves of a bush that grows on hills in many warm countries, and people drink it every day."


def test_pages_that_do_not_name_their_content():
    for page, text in {
            "<body><h1>Tea</h1><p>Tea is a drink.</p><p>It is made from leaves.</p></body>": "Tea\nTea is a drink.\nIt is made from leaves.",
            "<div class='post-content'><p>A short post.</p></div>": "A short post.",
            f"<p>{LONG}</p><p><a href=x>More</a></p>" * 3: "\n".join([LONG] * 3),
            "<ul class=menu><li><a href=/>Home</a></ul><ul><li>Milk<li>Tea</ul><div class='site-footer'>Me</div>": "Milk\nTea",
            "<div class='comment-list'><p>I like it.</p></div><p>One.</p>": "One."}.items():
        assert extraction.main_text(page) == text


def test_names_count_as_a_whole():
    page = "<article><p class='share-price'>One.</p><table class='related-work'><tr><td>Two.</table><p class='share-buttons'>No</p></article>"
    assert extraction.main_text(page) == "One.\nTwo."


def test_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept):
            return (sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k)
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(extraction.source_side(scores, edges)) == pytest.approx(best)


def test_ranks_come_from_the_named_folder():
    assert bpe.read_ranks(os.environ["TOKENIZER_DIR"]) == bpe.read_ranks()
