"""Single texts, pages and archives through the parts of the operators."""

import itertools
import os
import random
import time
import tracemalloc

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fixedcut.llm import credentials, decontamination, pages, pieces, simhash, toxicity, warc


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(pieces.read_model())


def test_ids_equal_the_library_and_decode_exactly(codec):
    library = SentencePieceProcessor(model_proto=pieces.read_model())
    draw = random.Random(5)
    texts = ["", " ", "  two  spaces ", "日本語 \U0001f642", "x" * 3000, "ab" * 2000 + "\n\n", "import   numpy"]
    texts += ["".join(draw.choice("aeinrsthoul  .éßñ_=-AB12\n") for _ in range(draw.randint(1, 200))) for _ in range(300)]
    for text in texts:
        ids = codec.encode(text)
        assert list(ids) == library.encode(text)
        assert codec.decode(ids) == text
    assert codec.decode(codec.encode("a▁b ▁")) == "a▁b ▁"


def test_streaming_window_gives_the_same_pieces(codec):
    library = SentencePieceProcessor(model_proto=pieces.read_model())
    for text in ("unbreakable", "unbreakable" * 4, "unbreakable" * 40, "antidisestablish" * 900):
        found = [codec.pieces[p] for p in codec.segment("▁" + text)]
        assert found == library.encode(text) == list(codec.encode(text))


def test_page_layout():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><h1>Tide &amp; wind</h1><p>First<br>line<p hidden>unseen<p>Second
      part<ul><li>one<li>two<ol><li>deep</ol></ul><table><tr><th>Port<th>Metres<tr><td>Oban<td>3.1<tr><td>A longer name<td>2</table>
      <div style="display: none">gone</div><pre>a  b\n c</pre><script>var x = "</p>";</script>end"""
    assert pages.render(page).split("\n") == [
        "Tide & wind", "", "First", "line", "", "Second part", "", "- one", "- two", "  1. deep", "",
        "Port           Metres", "Oban           3.1", "A longer name  2", "", "a  b", " c", "", "end",
    ]
    assert pages.render(None) == "" and pages.render("a < b") == "a < b"


def test_only_attributes_hide_elements():
    shown = """<a title="the hidden truth">a</a> <a href="/?type=hidden">b</a> <i data-x='style="display:none"'>c</i>
      <i style="backface-visibility: hidden">d</i> <i class=hidden>e</i>"""
    assert pages.render(shown) == "a b c d e"
    unseen = """<i HIDDEN>a</i><i hidden="">b</i><i style=display:none>c</i><i title=x style='color: red; Visibility : hidden'>d</i>e"""
    assert pages.render(unseen) == "e"


def test_blocks_end_below_many_open_elements():
    for depth in (10, 300, 20_000):
        assert pages.render("<div style='display:none'>" + "<b>x" * depth + "</div>seen") == "seen"
    assert pages.render("<div hidden><table><tr><td>" + "<b>" * 300 + "</div>x</table></div>seen") == "seen"


def test_heads_end_with_the_first_content():
    for head in ("<head><title>t</title>", "<head><meta charset=x><style>p {}</style>\n", "<head><title>t</title></head>"):
        assert pages.render(head + "<body>seen") == pages.render(head + "seen") == pages.render(head + "<b>seen") == "seen"


def test_lists_tables_and_visibility():
    assert pages.render("<ol start=5><li>a<li value=9>b<li>c</ol>") == "5. a\n9. b\n10. c"
    assert pages.render("<ul><li>x <td>cell</td></ul>") == "- x cell"
    spanned = "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>d<td>e<tr><td rowspan=0>f<td>g<tr><td>h</table>"
    assert pages.render(spanned).split("\n") == ["a  b", "   c", "d     e", "f  g", "   h"]
    assert pages.render("<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no") == "yes"
    assert pages.render("<div hidden>no <b style='visibility:visible'>no</b></div>yes") == "yes"


@pytest.mark.parametrize("tag", ["font", "div", "td", "b hidden"])
def test_unclosed_tags_take_little_memory(tag):
    page = f"<{tag}>word " * 100_000
    tracemalloc.start()
    words = pages.render(page).split()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == (0 if "hidden" in tag else 100_000) and peak < 200e6


def test_archives_keep_payloads_and_find_damage(spark, tmp_path):
    long = "<p>tide</p>" * 200
    rows = [(1, "http://a/", long), (2, None, "short"), (3, "http://b/", long), (4, "http://c/", "short"), (5, "u", "ü" * 9_000_000)]
    given = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(given, f"{tmp_path}/archive")
    found = {int(r.page_id): r for r in warc.read_archives(spark, f"{tmp_path}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.refers_to} == {1: ("revisit", "3")}
    assert all(r.intact for r in found.values())
    assert all(found[i].payload is None or bytes(found[i].payload).decode() == html for i, _, html in rows)
    part = next(p for p in os.scandir(f"{tmp_path}/archive") if p.name.startswith("part-") and p.stat().st_size)
    data = open(part.path, "rb").read()
    record = next(warc.inflate(data))
    assert not warc.parse_record(record.replace(b"HTTP/1.1 200", b"HTTP/1.1 500"))["intact"]
    with pytest.raises(ValueError):
        list(warc.inflate(data[:-20]))


def test_disguised_words_are_restored(spark):
    words = spark.createDataFrame([("stupid loser pathetic idiot plain words are here too " * 50,)], "text string")
    model = toxicity.character_model(words).tolist()
    # Invented disguises of rude words.
    disguised = {"s.t.u.p.i.d": "stupid", "l0ser": "loser", "looooser": "loser", "p4th3tic": "pathetic", "id1ot": "idiot"}
    assert {w: toxicity.restore(w, model) for w in disguised} == disguised


def test_spaced_and_doubled_letters_are_restored(spark):
    words = spark.createDataFrame([("such a stupid loser has an idea and is an ass in a plain way " * 50,)], "text string")
    features = toxicity.Features(toxicity.character_model(words), ["stupid", "loser", "ass"])
    # Invented disguises of rude words.
    disguised = {
        "such a s t u p i d idea": {"stupid"}, "S T U P I D L O S E R": {"stupid", "loser"}, "an a s s in": {"ass"},
        "stuupid": {"stupid"}, "s t u u p i d": {"stupid"}, "a.s.s": {"ass"}, "a plain idea": set(),
    }
    assert {text: set(features.of(text)) for text in disguised} == disguised


def test_random_tokens_are_told_from_words(spark):
    # Tokens made up for the test; none is a real credential.
    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(draw.choice(letters) for _ in range(44)) for _ in range(20)]
    names = ["a-rather-long-name-of-words-" + "and-more-" * n for n in range(1, 20)]
    texts = spark.createDataFrame([(x, x in keys) for x in keys + names], "text string, key boolean")
    limits = credentials.discovery_limits(texts)
    found = texts.select("key", (F.size(credentials.all_secrets(F.col("text"), limits)) > 0).alias("found")).collect()
    assert sum(r.found for r in found if r.key) >= 18 and not any(r.found for r in found if not r.key)


def test_dense_groups_give_few_links(spark):
    near = [(sum(1 << b for b in (i, i // 2 + 8, 40 + i % 9)),) for i in range(40)]
    points = spark.createDataFrame(sorted(set(near)), "fp long")
    links = simhash.fingerprint_links(points, 4).distinct()
    assert 0 < links.count() and links.where("bit_count(src ^ dst) > 4").count() == 0


def test_items_quoted_in_part_are_found(spark):
    item = [f"w{i}" for i in range(59)]
    other = [f"x{i}" for i in range(50)]
    changed = ["x" if i % 5 == 4 else w for i, w in enumerate(item)]
    texts = [other + item[10:50] + other, item[30:] + other, other + item[:25], other + changed[:30], other + item[20:32] + other, other]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(0, 40), (1, -30), (2, 50), (3, 50)]


def test_texts_full_of_keys(spark):
    """Overlaps, order and marks over several blocks of spans, against a plain loop."""
    # Keys made up for the test; none is a real credential.
    draw = random.Random(11)
    hexes = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    mixed = lambda n: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    kinds = (lambda: hexes(32), lambda: mixed(44), lambda: "token=" + mixed(40), lambda: "é word", lambda: mixed(30) + "/" + hexes(30), lambda: "AKIA" + "Q7" * 9)
    texts = [" ".join(draw.choice(kinds)() for _ in range(n)) for n in (1, 3, 255, 256, 257, 1500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", None])], "doc_id int, text string")
    limits = credentials.discovery_limits(docs)
    assert limits
    text = F.col("text")
    found = docs.select("text", credentials.known_secrets(text).alias("known"), credentials.odd_tokens(text).alias("odd"), credentials.all_secrets(text, limits).alias("all"))
    redacted = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    for i, r in enumerate(found.collect()):
        odd = [s for s in r.odd if s.doubt <= limits.get(s.band, -1) and not any(k.start < s.end and s.start < k.end for k in r.known)]
        spans = sorted((s.start, s.rank, s.end) for s in [*r.known, *odd])
        assert [(s.start, s.rank, s.end) for s in r["all"]] == spans
        assert all(r.text[s.start : s.end] == s.token for s in r["all"])
        at, parts = 0, []
        for start, _, end in spans:
            parts += [r.text[at:start], "[SECRET]"] if start >= at else []
            at = max(at, end)
        assert redacted[i] == (r.text and "".join(parts) + r.text[at:])


def test_a_hundred_thousand_keys_take_seconds(spark):
    # Keys made up for the test; none is a real credential.
    keys = " ".join(f"{i * 2654435761 % 2**61:032x}" for i in range(100_000))
    docs = spark.createDataFrame([(1, keys)], "doc_id int, text string")
    began = time.monotonic()
    assert credentials.redact(docs).first().text == " ".join(["[SECRET]"] * 100_000)
    assert time.monotonic() - began < 120


def test_masks_meet_every_item_with_a_fifth_changed():
    for size in range(decontamination.LEAST, 23):
        masks = decontamination.SHORT_MASKS if size < decontamination.SHORT else decontamination.MASKS
        windows = [{at + i for i, x in enumerate(m) if x == "1"} for m in masks for at in range(size - len(m) + 1)]
        missed = [c for c in itertools.combinations(range(size), size // 5) if all(w & set(c) for w in windows)]
        assert not missed, (size, missed[:3])


def test_short_items_with_changed_words_are_found(spark):
    around = [f"x{i}" for i in range(8)]
    items, texts, wanted = [], [], set()
    for size in (4, 5, 7, 10, 11, 12):
        item = [f"w{size}n{i}" for i in range(size)]
        items.append((size, " ".join(item)))
        for n in (size // 5, size // 5 + 1):
            for changed in itertools.combinations(range(size), n):
                if size >= decontamination.LEAST and n == size // 5:
                    wanted.add((len(texts), size))
                texts.append(" ".join(around + ["other" if i in changed else w for i, w in enumerate(item)] + around))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_disguises_of_learned_words_are_restored(spark, data_root):
    """Words of the lexicon, each disguised in many ways, inside a clean text."""
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.character_model(docs.select("text"))
    labelled = docs.join(labels.where(~toxicity.held_out()), "doc_id").select("text", "toxic")
    lexicon, _ = toxicity.learn_lexicon(labelled, model)
    features = toxicity.Features(model, lexicon)
    signs = {"o": "0", "i": "1!", "e": "3", "a": "4@", "s": "5$", "t": "7+", "l": "1|"}
    draw = random.Random(2)
    swapped = lambda w, share: "".join(draw.choice(signs[c]) if c in signs and draw.random() < share else c for c in w)
    ways = {
        "few signs": lambda w: swapped(w, 0.3), "many signs": lambda w: swapped(w, 0.8),
        "repeated": lambda w: w.replace(w[2], w[2] * 4), "dots": ".".join, "spaces": " ".join, "wide": "  ".join, "lines": "\n".join,
    }
    words = [w for w in lexicon if w.isascii() and w.isalpha() and len(w) > 3]
    assert words
    for way, disguise in ways.items():
        found = [w in features.of(f"they say {disguise(w)} there") for w in words for _ in range(5)]
        assert sum(found) >= 0.9 * len(found), way


def test_words_written_in_two_parts(spark):
    # Invented sentences around rude words.
    rows = [("a stupid and worthless one", 1), ("it is worth less than that", 0)]
    halves = toxicity.split_words(spark.createDataFrame(rows, "text string, toxic int"), ["stupid", "worthless", "stup*"])
    model = toxicity.character_model(spark.createDataFrame(rows, "text string, toxic int").select("text"))
    features = toxicity.Features(model, ["stupid", "worthless"], halves)
    found = {t: set(features.of(t)) for t in ("so stu pid.", "stu\n pid", "worth less", "xstu pid", "stu pids", "wort hless")}
    assert found == {"so stu pid.": {"stupid"}, "stu\n pid": {"stupid"}, "worth less": set(), "xstu pid": set(), "stu pids": set(), "wort hless": {"worthless"}}
    assert "idiot" in toxicity.Features(model, ["idiot"]).of("1d10t") and toxicity.Features(model, ["ass"]).of("4$$, 455") == {"ass"}
    assert not toxicity.Features(model, ["ass"]).of("455 $4.55 4,55")
