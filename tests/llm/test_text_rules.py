"""Pages, secrets and the learnt filters, on texts made up for the tests."""

from __future__ import annotations

import base64
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from towerscope.llm import outliers, secrets, site_templates, toxicity, weak_quality
from towerscope.llm.textstats import STATISTICS, text_statistics

from .conftest import SCHEMA, rows_of, sentence


def test_main_text(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Home</a></nav><div>Call us</div>"
                f"<div class='cookie-notice'>ok?</div><h1>Title {i}</h1><p>First &amp; <b>bold\n {i}</b><p>Second {i}"
                f"<section class=comments><p>me too</section><form>q</form><footer>(c)</footer></body></html>")

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)]
    rows += [(20, "http://b.example/", page(20)), (21, None, None), (22, "x", ""), (23, "http://a.example/z",
             "<body><div>Call us</div><article><div>Call us</div><p>Call us</p>end</article>after</body>"), rows[3]]
    got = site_templates.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == len(rows)
    text = {row["page_id"]: row["text"] for row in got}
    assert text[3] == "Title 3\nFirst & bold 3\nSecond 3"
    assert text[20] == "Call us\nTitle 20\nFirst & bold 20\nSecond 20"  # one page shows no template
    assert (text[21], text[22], text[23]) == ("", "", "Call us\nend")


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><article><p>{0}</p></article></body>',
    '<main class="content with-sidebar"><p>{0}</p></main>',
    '<article class="post comments-open"><p>{0}</p></article><div class="comments"><p>First!</p></div>',
    '<div class="ad-free"><p>{0}</p></div>',
    '<body><form action="/"><input name="q"><div><p>{0}</p></div></form></body>',
    '<form><article><p>{0}</p><form><p>Name</p></form></article></form>',
    '<div class="sidebar-layout menu"><header><article><p>{0}</p></article></header></div>',
    '<article><p>{0}</p></article><article class="card"><p>Read next</p></article>',
    '<aside><article><p>Short</p></article></aside><main><p>Intro</p><article><p>{0}</p></article></main>',
])
def test_the_article_stays_whatever_holds_it(page):
    prose = "A long enough article about towers and the weather around them."
    assert site_templates.main_text(page.format(prose)) == prose


def test_very_long_and_deep_pages():
    prose = "word " * 200_000
    page = "<div>" * 5_000 + f"<p>{prose}</p>" + "</div>" * 5_000
    assert site_templates.main_text(page) == prose.strip()


def test_copies_of_a_page_are_no_template(spark):
    story = "<p>A long story about one thing.</p><div><p>It goes on here.</p></div>"
    marked = f"<body><div><article><section>{story}</section></article></div></body>"
    # made-up pages: one story at many addresses, and again with a date that changes
    rows = [(i, f"http://a.example/{i}", marked) for i in range(12)]
    rows += [(100 + i, f"http://b.example/{i}", f"<body><div>{story}</div><i>{i}</i></body>") for i in range(12)]
    # a section's template on a few of many pages, and a line that fewer share by chance
    rows += [(200 + i, f"http://c.example/{i}", f"<body>{'<div>Section</div>' * (i < 9)}{'<div>Chance</div>' * (i < 4)}"
              f"<p>Page {i}</p></body>") for i in range(64)]
    got = site_templates.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    text = {row["page_id"]: row["text"] for row in got}
    whole = "A long story about one thing.\nIt goes on here."
    assert all(text[i] == whole and text[100 + i] == f"{whole}\n{i}" for i in range(12))
    assert text[200] == "Chance\nPage 0" and text[208] == "Page 8"


def _der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size]) + content if size < 128 else bytes([tag, 0x82]) + size.to_bytes(2, "big") + content


def test_secrets_are_confirmed_by_structure(docs, no_docs):
    # invented key material: the structure of an RSA key around meaningless numbers
    key = _der(0x30, b"".join(_der(0x02, bytes([i]) * 40) for i in range(1, 10)))
    encoded = base64.b64encode(key).decode()
    token = ".".join(base64.urlsafe_b64encode(part).decode().rstrip("=") for part in
                     (json.dumps({"alg": "HS256"}).encode(), b'{"sub":"nobody"}', b"0123456789"))
    kinds = lambda text: [kind for _, _, kind in secrets.find_secrets(text)]
    assert kinds(f"x {encoded} y") == ["encoded_key"]
    assert kinds(f"x {base64.b64encode(b'z' + key).decode()} y") == []
    assert kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{encoded}\n-----END RSA PRIVATE KEY-----")[0] == "private_key"
    assert kinds(f"see {token}") == ["signed_token"] and kinds("eyJhbGciOi.aaaa.bbbb") == []
    assert secrets.find_secrets('é PassWord = "abc123" AKIA' + "Z" * 16 + " " + "0af" * 8) == [
        (2, 20, "assign"), (22, 42, "access"), (43, 67, "hex")]
    assert kinds("token: short paſsword=abcdefg AKIASHORT 0123456789abcdef") == []
    assert secrets.redact("a secret=abcdef b") == "a [secret] b" and secrets.redact(None) is None
    assert secrets.digest(secrets.secret_findings(docs)).count() == docs.count() == secrets.without_secrets(docs).count()
    assert secrets.without_secrets(docs).exceptAll(docs).count() == 0
    assert secrets.secret_findings(no_docs).count() == 0


def test_keys_in_other_layouts():
    # invented key material: the structures of keys around meaningless numbers
    key = _der(0x30, b"".join(_der(0x02, bytes([i]) * 41) for i in range(1, 10)))
    field = lambda content: len(content).to_bytes(4, "big") + content
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"q" * 150)
    wrapped = lambda data, end: end.join(re.findall(".{1,64}", base64.b64encode(data).decode()))
    armoured = lambda body: f"-----BEGIN RSA PRIVATE KEY-----{body}-----END RSA PRIVATE KEY-----"
    for end in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", '\\n" +\n  "', '"\n"'):
        text = armoured(end + wrapped(key, end) + end)
        assert secrets.redact(f'{{"key": "{text}"}} rest') == '{"key": "[secret]"} rest'
        for data in (key, ssh):
            assert secrets.redact(f"see{end}{wrapped(data, end)}{end}Then more") == f"see{end}[secret]{end}Then more"
    for end in ("\n", "\\n"):
        head = f"{end}Proc-Type: 4,ENCRYPTED{end}DEK-Info: AES-128-CBC,0A1B2C3D{end}{end}"
        assert secrets.redact(f"a {armoured(head + wrapped(b'unreadable bytes' * 20, end) + end)} b-c") == "a [secret] b-c"
    assert secrets.find_secrets(armoured("\nno key - only words\n")) == []
    two = f"{base64.b64encode(key).decode()}\n{base64.b64encode(key).decode()}"
    assert secrets.redact(two) == "[secret]\n[secret]"
    assert secrets.find_secrets(wrapped(b"z" + key, "\n")) == []


def test_statistics():
    stat = dict(zip(STATISTICS, text_statistics("a b c d e\na b c d e\n\nX # é")))
    assert (stat["n_words"], stat["word_chars"], stat["n_symbols"], stat["n_dup_lines"], stat["n_repeat_words"]) == (13, 13, 1, 1, 10)
    assert set(text_statistics(None)) == set(text_statistics(" \n")) == {0}


def _corpus(spark):
    """Plain documents, and every fifth one junk: shouted, full of symbols or stuttering."""
    rng = random.Random(3)
    made = []
    for i in range(600):
        text = " ".join(sentence(rng, 9).capitalize() for _ in range(8))
        junk = {0: text.upper().replace(" ", "!! "), 5: text.replace(" ", "*** "), 10: " ".join(w for w in text.split() for _ in "1234567")}
        made.append(junk.get(i % 15, text))
    return spark.createDataFrame([*rows_of(made), (9000, None, *([None] * 7)), (9001, "", *([None] * 7))], SCHEMA)


def test_quality_is_learnt_without_labels(spark, no_docs):
    docs = _corpus(spark)
    scorer = weak_quality.train(docs)
    kept = {row["doc_id"]: row["kept"] for row in weak_quality.quality_scores(docs, scorer).collect()}
    right = sum(kept[i] == bool(i % 5) for i in range(600))
    assert right >= 590 and not kept[9000] and not kept[9001]
    good = weak_quality.good_documents(docs, scorer)
    assert good.columns == docs.columns and good.count() == sum(kept.values())
    assert weak_quality.quality_scores(no_docs, weak_quality.train(no_docs)).count() == 0


def test_outliers_are_judged_by_group(spark, no_docs):
    kept = {row["doc_id"]: row["kept"] for row in outliers.judge(_corpus(spark)).collect()}
    assert len(kept) == 602 and sum(kept[i] == bool(i % 5) for i in range(600)) >= 590
    assert not kept[9000]
    assert outliers.judge(no_docs).count() == 0


def test_sources_of_any_size_are_judged_by_themselves(spark):
    corpus = _corpus(spark)
    # source b has three sound documents and a junk one, source c only junk, and n no name
    small = {0: "b", 1: "b", 2: "b", 3: "b", 15: "c", 4: "n"}
    names = F.create_map(*(F.lit(x) for pair in small.items() for x in pair))
    named = corpus.withColumns({"lang": F.lit("en"), "source": F.nullif(F.coalesce(F.try_element_at(names, F.col("doc_id").cast("int")), F.lit("a")), F.lit("n"))})
    kept = {row["doc_id"]: row["kept"] for row in outliers.judge(named).collect()}
    assert {i: kept[i] for i in small} == {0: False, 1: True, 2: True, 3: True, 15: False, 4: True}


def test_counts_of_texts_follow_their_definitions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é", "#", "$x", " ", "  ", "\t", "\n", "\n\n", "\u00a0", "a b a b a b "]) for _ in range(rng.randint(0, 60)))
             for _ in range(300)]
    texts += ["word " * 50_000, "w" * 200_000, "a b c d e\n" * 2]
    for row in outliers.judge(spark.createDataFrame([*rows_of(texts)], SCHEMA)).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert [row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words)]


def test_toxicity_chain_on_held_out_documents(spark, no_docs):
    rng = random.Random(8)
    words = ["idiot", "moron", "loser", "clown", "scum", "stupid", "trash", "worthless", "pathetic", "disgusting"]
    toxic = [i % 4 == 0 for i in range(800)]
    texts = [f"{sentence(rng)} {rng.choice(words) if bad else ''} {sentence(rng)}" for bad in toxic]
    docs = spark.createDataFrame([*rows_of(texts), (9000, None, *([None] * 7))], SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(400)] + [(None, 1, 1), (5, 1, None)],
                                   "doc_id bigint, quality int, toxic int")
    got = {row["doc_id"]: row["is_toxic"] for row in toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).collect()}
    assert sum(got[i] == toxic[i] for i in range(400, 800)) >= 390 and not got[9000]
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert not toxicity.toxicity_scores(docs, unlabelled).where("is_toxic").count()
    assert toxicity.toxicity_scores(no_docs, unlabelled).count() == 0


def test_toxicity_kinds_are_learnt_in_every_language(spark):
    rng = random.Random(9)
    # invented words of two languages; in each, the first two go together and so do the others
    marks = {"en": (("zuvva", "zuvvo"), ("yirrq", "yorrq")), "fr": (("xêlva", "xêlvo"), ("wûrzi", "wûrzo"))}
    rows = []
    for i in range(800):
        lang = ("en", "fr")[i % 2]
        bad = " ".join(marks[lang][i // 8 % 2]) if i % 8 < 2 else ""
        rows.append((i, f"{sentence(rng)} {bad} {sentence(rng)}", lang, i % 8 < 2))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, bad boolean")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "1 AS quality", "int(bad) AS toxic")
    scores = toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).where("doc_id >= 600").collect()
    kinds = {}
    for row in scores:
        i = row["doc_id"]
        if i % 8 < 2:
            kinds.setdefault((i % 2, i // 8 % 2), set()).add((row["p_kind_1"] > 0.5, row["p_kind_2"] > 0.5))
        else:
            assert row["p_kind_1"] < 0.5 and row["p_kind_2"] < 0.5
    for lang in (0, 1):
        assert sorted([*kinds[lang, 0], *kinds[lang, 1]]) == [(False, True), (True, False)]
