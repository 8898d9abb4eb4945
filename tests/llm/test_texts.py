"""Tokens, mixing, languages, quality, fingerprints, pages and archives on small made-up input."""

import hashlib
import random

import numpy as np
import tiktoken

import corpus_pipeline
from logwarden.llm import (
    balanced_mix,
    byte_pairs,
    language_mixture,
    page_text,
    quality_model,
    spot_signatures,
    web_archive,
)
from logwarden.llm.tables import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " \n\t x   y\x85z", "a" * 5000, "it's we'll 'S\r\n\r\n  n123½ the the the", "日本語🙂 👩‍👩‍👧", "\x00\x01"]


def odd_docs(spark):
    return spark.createDataFrame([(i, t, "s", 5) for i, t in enumerate(ODD)], "doc_id bigint, text string, source string, size int")


def test_tokens_equal_the_public_encoder_and_decode_exactly(spark):
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path())
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.encode(odd_docs(spark), ranks).collect():
        text = ODD[row.doc_id] or ""
        ids = public.encode_ordinary(text)
        assert (row.n_tokens, row.ids, bytes(row.decoded).decode()) == (len(ids), " ".join(map(str, ids)), text)
    words = [b"banana", b" aaaaaaa", "Êéê".encode(), b"x"]
    folded = spark.createDataFrame([(w,) for w in words], "w binary").select("w", byte_pairs.fold_merges("w", ranks).alias("p"))
    for row in folded.collect():
        assert [ranks[p.encode("latin-1")] for p in row.p] == public.encode_ordinary(bytes(row.w).decode())


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.choice((0, 1, 5, 40, 900)), rnd.choice(("a", "b", "b", "b", "tiny", None))) for i in range(900)]
    rows = [(i, "w" if s == "tiny" else t, s) for i, t, s in rows]
    mixed = balanced_mix.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    got = mixed.toPandas()
    assert len(got) == 900 and (got["taken"] <= 3 * got["size"]).all()
    assert abs(got.groupby("source_size")["target"].first().sum() - got["size"].sum()) < 1e-6
    sums = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    # A source of few large documents cannot come nearer than its small ones make up for.
    assert (abs(sums["taken"] - sums["target"]) <= sums["target"] / 1000).all()
    assert mixed.exceptAll(mixed).count() == 0
    assert balanced_mix.mix_sources(odd_docs(spark).limit(0)).count() == 0


def test_languages_and_mixtures(spark):
    # Made-up sentences of two languages.
    english, german = "the weather is nice and we walk home together", "das wetter ist schön und wir gehen zusammen nach hause"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2]) for i in range(20)]
    model = language_mixture.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = [english, german, f"{english} {english} {german}", None, "12 + 3", ""]
    found = language_mixture.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model)
    rows = sorted(found.collect())
    assert [r.lang_pred for r in rows] == ["en", "de", "en", "und", "und", "und"]
    assert rows[2].languages == ["de", "en"] and 0.5 < rows[2].score < 0.8 and rows[3].score == 0


def test_a_rare_language_is_learnt_from_a_bounded_sample(spark):
    english, german = "the weather is nice", "das wetter ist schön"  # made-up sentences
    rows = [(i, english, "en") for i in range(3000)] + [(i, german, "de") for i in range(3000, 3005)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_mixture.train(docs, limit=100)
    assert model.languages == ["de", "en"]
    assert [r.lang_pred for r in language_mixture.identify(docs.where("doc_id > 2998"), model).orderBy("doc_id").collect()] == ["en"] + ["de"] * 5


def test_quality_model_separates_symbols_from_sentences(spark):
    rnd = np.random.default_rng(1)
    x = rnd.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality_model.fit(x[:1500], y[:1500], turns=50).score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9
    rows = odd_docs(spark).select(quality_model.features("text").alias("f")).collect()
    assert all(len(r.f) == len(quality_model.FEATURES) and np.isfinite(r.f).all() for r in rows)


def test_corpus_keeps_all_documents_when_no_label_can_be_learnt_from(spark, tmp_path):
    for name, labels in (("empty", []), ("unusable", [(1, None), (2, 7), (900, 1)])):
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good_text(spark, odd_docs(spark), f"{tmp_path}/{name}").count() == len(ODD)


def test_fingerprints_of_edited_texts(spark):
    docs = [(5, "the red fox sat\nand ate of bread"), (9, "a house is big"), (2, None), (7, "the red fox sat\nand ate of bread")]
    rows = {r.doc_id: r for r in spot_signatures.fingerprint_edits(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    order, texts = [9, 7, 5, 2], dict(docs)
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        assert rows[i].edited == text[: len(text) - half] + (texts[following] or "")[:half]
    assert rows[5].marks == rows[7].marks and rows[2].marks == [] and rows[7].next_marks == rows[5].marks


def test_page_text_leaves_boilerplate_out():
    base = [
        f"<body><nav><a href=/>Menu {i}</a></nav><article><h1>Title {i}</h1><p>A long enough sentence about thing {i}, with words.</p>"
        f"<p>More of it follows here. It ends.</p></article><footer>&copy; {i}</footer>"
        for i in range(60)
    ]
    field = page_text.fit([page_text.leaf_blocks(p) for p in page_text.labelled_pages(base)])
    page = "<nav>x</nav><script>var a='<p>';</script><article><h1>A &amp; B</h1><p>One \n two&nbsp;three, a sentence.<p>Cut sh"
    blocks = page_text.leaf_blocks(page)
    main = [b.text for b, m in zip(blocks, field.main_blocks(blocks), strict=True) if m]
    assert main == ["A & B", "One two three, a sentence.", "Cut sh"]
    assert page_text.leaf_blocks("") == [] and field.main_blocks([]) == []


def test_hidden_elements_without_end_tag_keep_the_rest_of_the_page():
    def texts(page):
        return [b.text for b in page_text.leaf_blocks(page)]

    for hidden in (
        "<svg class='icon' />",
        "<svg><path d='M0'><title>Icon</title><style/><text>Drawn</text></svg>",
        "<svg><g><path d='M0'>",
        "<svg><foreignObject><div>Drawn</div></foreignObject></svg>",
        "<datalist id=x><option value=a>A<option value=b>B</datalist>",
        "<select><optgroup><option>A<option>B</select>",
        "<template><div><p>Later</div></template>",
        "<div><canvas>Old browser</div>",
        "<script>if (a </b>/) '<p>'</script>",
    ):
        assert texts(f"<article>{hidden}<p>First.</p><svg></svg><p>Second.</p></article>") == ["First.", "Second."], hidden
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    assert texts(f"<p>So {formula} holds.</p><p>Next.") == ["So x=2 holds.", "Next."]


def test_archive_round_trip(spark):
    same = "é" * 600
    pages = [(1, "http://a/x?y", same), (2, None, same), (3, "http://a/\r\nb", "WARC/1.1\r\n\r\n\r\n"), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    path = scratch_path(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = web_archive.assemble_captures(web_archive.read_archive(spark, path)).collect()
    by_id = {int(bytes(r.metadata.payload).split(b":")[1]): r for r in rows}
    assert sorted(by_id) == [1, 2, 3, 4, 5, 6] and all(r.request.type == "request" for r in rows)
    for i, _, html in pages[1:]:
        payload = (html or "").encode()
        assert bytes(by_id[i].response.payload) == payload
        assert by_id[i].response.payload_digest == hashlib.sha1(payload).hexdigest()
    assert by_id[1].response.type == "revisit" and by_id[1].response.refers_to == by_id[2].response.record_id
