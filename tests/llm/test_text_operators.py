"""The corpus operators against plain Python versions, on small made-up texts."""

import hashlib
import os
import random
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language, lengths, mixing, near_duplicates, quality_rules, repeats, resampling, urls
from quarry.llm.queries import fold, tokenizer_file
from quarry.llm.texts import map_arrow

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def documents(spark, seed=1, n=60):
    """Random texts with copies, near copies, shared passages, nulls, blanks and one very long text."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "Gamma", "déjà", "e", "ZETA", "eta.", "漢字", "42", "x-y"] + [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \n\t", "one", "...", "one two", "one two"]
    for _ in range(n):
        body = rng.choices(words, k=rng.choice([3, 20, 120]))
        if rng.random() < 0.3:
            body.insert(len(body) // 2, passage)
        texts.append(rng.choice([" ", "\n", "  "]).join(body))
    long = [t for t in texts if t and len(t) > 400]
    texts += [long[0], long[0], long[0] + " more", long[1].replace("w1", "W1", 1) + "!", "tail " + long[2], "z" * 700, " ".join(rng.choices(words, k=30_000))]
    rows = [(i * 3 % 101, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[10:12], SCHEMA).repartition(3), rows + rows[10:12]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("common", [0, 64])
def test_repeated_strings(spark, common):
    df, rows = documents(spark)
    first = {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
    want = set()
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < i:
                gone[k:k + 50] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.add((i, len(raw), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()))
    got = repeats.remove_repeats(df, common=common).collect()
    assert len(got) == len(rows) and sum(r.n_removed for r in got) > 0
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert {r.n_words for r in got} == {"kept"}


def test_merged_shards_group_equal_windows():
    rng = np.random.default_rng(3)
    length = rng.integers(50, 99, 40)
    text = rng.integers(97, 99, int(length.sum())).astype(np.uint8)
    text[rng.integers(0, len(text), 20)] = 0
    ends = np.cumsum(length)
    windows = Counter(text[a:a + 50].tobytes() for n, e in zip(length, ends) for a in range(e - n, e - 49))
    for shard in (120, 1 << 19):
        place, first = repeats.merged_windows(text, length, shard=shard)
        groups = np.split(place, first[1:])
        assert all(len({text[p:p + 50].tobytes() for p in g}) == 1 for g in groups)
        assert sorted(map(len, groups)) == sorted(windows.values())


def test_benchmark_passages(spark):
    df, rows = documents(spark)
    long = next(t for _, t, *_ in rows if t and len(t) > 500)
    items = [(1, " ".join(long.split()[5:30])), (2, "one two"), (3, "ONE"), (4, None), (5, "?!"), (6, " ".join(long.split()[20:40])), (1, " ".join(long.split()[5:30])), (None, "w7 w7")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    want = set()
    for i, t, *_ in rows:
        w, hit, found = norm(t), set(), set()
        for item, text in items:
            v = norm(text)
            n = min(10, len(v))
            for s in range(len(v) - n + 1 if v else 0):
                for k in range(len(w) - n + 1):
                    if w[k:k + n] == v[s:s + n]:
                        hit |= set(range(k, k + n))
                        found.add(item)
        want.add((i, len(w), len(hit), ",".join(sorted(str(x) for x in found - {None}))))
    for size in (1_000_000, 20):
        marked = decontaminate.mark_items(df.drop("n_words"), benchmark, block_words=size)
        got = marked.select("doc_id", "n_words", decontaminate.count_hit(F.col("hit_words")), F.array_join("hit_items", ",")).collect()
        assert {tuple(r) for r in got} == want
    cut = decontaminate.remove_items(df, benchmark, max_share=1.0)
    assert cut.columns == df.columns and cut.count() == len(rows)
    left = decontaminate.mark_items(cut.filter(F.length("text") > 500), benchmark.filter("item_id in (1, 6)")).filter(F.size("hit_words") > 0)
    assert left.count() == 0


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 2)
    df, rows = documents(spark)
    sets = []
    for _, t, *_ in rows:
        w = words_of(ascii_lower(t))
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    component = [r[0] for r in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
        if component == (component := list(component)):
            break
    got = near_duplicates.link_near_duplicates(df, 3, 90).collect()
    assert {tuple(r) for r in got} == {(r[0], len(s), c) for r, s, c in zip(rows, sets, component)}
    kept = near_duplicates.keep_one(df, 3, 90)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(component)


def test_group_links_connect_like_all_pairs():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 40, rng.integers(5, 30)).astype(np.uint64)) for _ in range(40)]
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 40 * len(np.union1d(a, b))

    def parts(links):
        own = list(range(40))
        for _ in own:
            for a, b in links:
                own[a] = own[b] = min(own[a], own[b])
        return own

    every = [(a, b) for a in range(40) for b in range(a) if linked(sets[a], sets[b])]
    assert parts(near_duplicates.group_links(sets, np.ones(40, bool), 40)) == parts(every)
    asks = np.arange(40) < 3
    assert {frozenset(x) for x in near_duplicates.group_links(sets, asks, 40)} == {frozenset(x) for x in every if min(x) < 3}


def test_quality_measures(spark):
    df, rows = documents(spark)
    rows = {(i, t) for i, t, *_ in rows}
    got = quality_rules.judge_quality(df, tokenizer_file("piece_bpe_32k.model")).collect()
    want = set()
    for i, t in rows:
        w = words_of(t)
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        want.add((i, len(w), sum(map(len, w)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), len(w) < 50 or 100 * len(again) > 50 * len(w)))
    assert {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)


#: Article 1 of the Universal Declaration of Human Rights.
ARTICLE = [
    "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
    "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης.",
    "يولد جميع الناس أحراراً متساوين في الكرامة والحقوق. وقد وهبوا عقلاً وضميراً وعليهم أن يعامل بعضهم بعضاً بروح الإخاء.",
    "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג איש ברעהו ברוח של אחווה.",
    "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए।",
    "সমস্ত মানুষ স্বাধীনভাবে সমান মর্যাদা এবং অধিকার নিয়ে জন্মগ্রহণ করে। তাঁদের বিবেক এবং বুদ্ধি আছে; সুতরাং সকলেরই একে অপরের প্রতি ভ্রাতৃত্বসুলভ মনোভাব নিয়ে আচরণ করা উচিত।",
    "மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும், உரிமைகளிலும் சமமானவர்கள், அவர்கள் நியாயத்தையும் மனச்சாட்சியையும் இயற்பண்பாகப் பெற்றவர்கள். அவர்கள் ஒருவருடனொருவர் சகோதர உணர்வுப் பாங்கில் நடந்துகொள்ளல் வேண்டும்.",
    "ప్రతిపత్తిస్వత్వముల విషయమున మానవులెల్లరును జన్మతః స్వతంత్రులును సమానులును నగుదురు. వారు వివేదనాంతఃకరణ సంపన్నులగుటచే పరస్పరము భ్రాతృభావముతో వర్తింపవలయును.",
    "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ ต่างมีเหตุผลและมโนธรรม และควรปฏิบัติต่อกันด้วยเจตนารมณ์แห่งภราดรภาพ",
    "មនុស្សទាំងអស់កើតមកមានសេរីភាពនិងសមភាពក្នុងផ្នែកសេចក្ដីថ្លៃថ្នូរនិងសិទ្ធិ។ មនុស្សមានវិចារណញ្ញាណនិងសតិសម្បជញ្ញៈជាប់ពីកំណើត ហើយគប្បីប្រព្រឹត្ដចំពោះគ្នាទៅវិញទៅមកក្នុងស្មារតីរាប់អានគ្នាជាបងប្អូន។",
    "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი და ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით.",
    "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ ու իրավունքներով։ Նրանք ունեն բանականություն ու խիղճ և միմյանց պետք է եղբայրաբար վերաբերվեն։",
    "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል።",
    "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。人間は、理性と良心とを授けられており、互いに同胞の精神をもって行動しなければならない。",
    "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다.",
]


def test_clean_texts_of_all_scripts_are_kept(spark):
    # The last two are made up: signs and numbers with a few letters of a script that has wide bands.
    texts = [*ARTICLE, " ".join(ARTICLE[-3]), "ሰው " + "#$ %& <| " * 9, "人人 " + " ".join(str(k * 7919 % 99991) for k in range(10, 90))]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = quality_rules.judge_quality(df, tokenizer_file("piece_bpe_32k.model"), min_words=12, count_signs=True).filter("kept").collect()
    assert {r.doc_id for r in got} == set(range(len(texts) - 2))


def test_url_rules_and_terms(spark):
    pages = [("http://a.ORG/x", "a.org", "/x", "org/", "allow"), ("https://example.org/es/1?q", "example.org", "/es/1", "example.org/es/", "block"),
             ("http://example.org", "example.org", "", None, "allow"), ("nothing", "", "", None, "allow"), (None, "", "", None, "allow"),
             ("http://casino-win.net/", "casino-win.net", "/", None, "block"), ("http://occasinos.net/", "occasinos.net", "/", None, "allow"),
             ("http://free.net/bets#y", "free.net", "/bets", None, "block"), ("http://free.net/free", "free.net", "/free", None, "allow")]
    df = spark.createDataFrame([(p[0], "old") for p in pages], "url string, rule string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    got = urls.judge_urls(df, rules).collect()
    assert sorted(map(str, [(r.url, r.host, r.path, r.rule, r.verdict) for r in got])) == sorted(map(str, pages))


def test_mix_reaches_targets(spark):
    df = spark.range(6000).selectExpr("id doc_id", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' end source", "id % 37 size")
    got = mixing.mix_sources(df).cache()
    by = {r.source: r for r in got.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()}
    total = sum(r["size"] for r in by.values())
    assert sum(r.target for r in by.values()) == pytest.approx(total)
    assert by[None].target == pytest.approx(3 * by[None]["size"]) and by[None].most == 3
    assert by["b"].target == pytest.approx(min(3 * by["b"]["size"], 2 * by["a"].target))
    assert all(abs(r.taken - r.target) <= 40 for r in by.values())
    again = mixing.mix_sources(df.repartition(5)).select("doc_id", "copies")
    assert again.exceptAll(got.select("doc_id", "copies")).count() == 0


def test_length_histogram(spark):
    n = [0, 0, 5, 9, 9, 9000]
    rows = lengths.length_histogram(spark.createDataFrame([(x,) for x in n], "n_tokens long")).collect()
    assert {(r.n_tokens, r.n_docs, r.docs_reaching, r.total_tokens, r.truncated_tokens) for r in rows} == {
        (x, n.count(x), sum(y >= x for y in n), sum(n), sum(min(x, y) for y in n)) for x in n}
    df, texts = documents(spark)
    counted = lengths.add_token_counts(df, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert counted.filter("n_tokens = 0").count() == sum(not r[1] for r in texts)


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    network = language.train_network(docs, fold(5) != 0, per_label=80)
    held = language.identify_language(docs.filter(fold(5) == 0), network)
    assert held.filter("lang = lang_pred").count() > 0.95 * held.filter("lang is not null").count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_language(odd, network).collect()} == {("und", 0.0)}
    assert language.train_network(odd.withColumn("lang", F.lit("en")), F.lit(True)) is None


def test_resampling_prefers_target_like_texts(spark):
    rows = [(i, ("good words here " if i % 2 else "junk ### junk ") * 40, i % 2 == 1 and i < 300) for i in range(600)]
    df = spark.createDataFrame(rows + [(1000, None, None)], "doc_id long, text string, good boolean")
    got = resampling.resample(df, F.col("good"), 0.5).collect()
    chosen = [r for r in got if r.selected]
    assert len(chosen) == round(0.5 * 601) and np.mean([r.doc_id % 2 == 1 for r in chosen]) > 0.95
    values = spark.createDataFrame([(float(x),) for x in [5, 5, 5, 1, 9, -3, 2]], "v double")
    assert [resampling.top_threshold(values, "v", k, bins=3, last=2) for k in (1, 2, 4, 5, 7)] == [9, 5, 5, 2, -3]


def test_resampling_leaves_out_toxic_passages(spark):
    # Made-up texts: every fifth has two insults among its 200 ordinary words. Odd ones have no label.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = rng.choices([f"w{k}" for k in range(400)], k=200)
        if i % 5 == 0:
            words[90:90] = ["pathetic", "moron"]
        rows.append((i, " ".join(words), i % 5 == 0 if i % 2 == 0 else None))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    chosen = {r.doc_id for r in resampling.resample(df, ~F.col("toxic"), 0.7, toxic=F.col("toxic")).filter("selected").collect()}
    assert len(chosen) == 420 and not any(i % 5 == 0 for i in chosen)


def test_word_hashes_fold_ascii_only():
    from quarry.llm.texts import NOT_SPACE, flat, hash_spans, spans

    data, off = flat(pa.array(["Ab ab", None, "Äb äb"]))
    start, end = spans(NOT_SPACE[data], off)
    h = hash_spans(data, start, end, fold=True)
    assert h[0] == h[1] and h[2] != h[3]


def test_token_counts_of_long_white_space():
    """Runs of white space that the pattern's engine can't take count like shorter ones."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = lengths.rank_encoding(file.read())
    short = len(encoding.encode_ordinary("a" + " " * 100 + "b")) - 100
    assert lengths.count_tokens(encoding, "a" + " " * 2_000_000 + "b") == 2_000_000 + short
    for text in ("a" + "\n" * 150_000, " " * 150_000 + "!", "x" + "\t " * 60_000 + "　y"):
        assert lengths.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))


def test_base_rule_counts_words_in_every_script(spark):
    df = spark.createDataFrame([(1, "今天天气很好我们去公园散步吧" * 30)], "doc_id long, text string")
    model = tokenizer_file("piece_bpe_32k.model")
    assert quality_rules.judge_quality(df, model).first()["base_failed"]
    assert not quality_rules.judge_quality(df, model, count_signs=True).first()["base_failed"]


def test_workers_give_freed_memory_back(spark):
    def fill(batches):
        for _ in batches:
            arrays = [np.ones(2000) for _ in range(20_000)]
            # The last array stays, so the space before it doesn't go back by itself.
            sys.modules["_kept"] = arrays[-1]
            yield pa.RecordBatch.from_arrays([pa.array([os.getpid()])], names=["pid"])

    pid = map_arrow(spark.range(0, 1, 1, 1), fill, "pid long").collect()[0]["pid"]
    with open(f"/proc/{pid}/statm") as file:
        assert int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") < 250e6
