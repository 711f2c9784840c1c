"""Corpus operators on small tables that the tests make up, against brute-force results."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from profitlane.llm import block_names, bpe, cover_tree, factorization, minhash, page_text, pivotal_mix, string_kernel, surrogates, token_spans
from profitlane.llm.labelled_pages import labelled_pages
from profitlane.llm.queries import byte_bpe_model

DOCS = "doc_id long, text string, lang string, source string, name string, row int"
#: Odd rows: missing, empty, blank and repeated texts, missing ids, and columns whose names the operators use too.
ODD = [(1, "a b  c", "en", "s", "x", 1), (2, "a b\tc", None, None, "x", 2), (3, None, "en", "s", None, 3), (4, "", "de", "t", "y", None),
       (5, " ", "de", "t", "y", 5), (None, "a b c", "en", "s", "x", 6), (None, "only here", None, "t", "x", 7), (1, "a b  c", "en", "s", "x", 1), (8, "é🙂 " * 3000, "fr", None, "z", 8)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def model():
    return byte_bpe_model()


def groups(ids, linked):
    """Smallest id reachable from each id."""
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_exact_duplicates(spark, odd):
    got = [(r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in block_names.exact_duplicates(odd, block_chars=2).collect()]
    assert sorted(got, key=str) == [(0, 1, 4, False), (0, None, 1, True), (1, 1, 4, False), (1, 1, 4, True), (2, 1, 4, False),
                                    (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True), (8, 8, 1, True)]
    kept = block_names.drop_exact_duplicates(odd, block_chars=2)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:4]) for r in kept.collect()) == [(0, "only"), (1, "a b "), (3, ""), (5, " "), (8, "é🙂 é")]
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab ") for _ in range(draw.randint(0, 7))) for _ in range(300)]
    rows = block_names.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block_chars=2).collect()
    plain = [re.sub(" +", " ", t) for t in texts]
    assert all(r["keep_id"] == plain.index(plain[r["doc_id"]]) and r["group_size"] == plain.count(plain[r["doc_id"]]) for r in rows)
    assert block_names.exact_duplicates(odd.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, odd, model):
    draw, reference = random.Random(2), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "日本", "🙂", "12", "²", "<|endoftext|>", "--", "\x1c", " "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(500)]
    texts += ["".join(draw.choices(letters, k=3000)) for letters in ("ab", "etaoinshr", "é日a", "0123", "=-*")] + ["word " * 40_000, "x" * 70_000 + " y"]
    coder = bpe.BytePairs(model)
    for text in texts:
        packed = b"".join(coder.encode(text))
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert "".join(coder.decode(packed[k:k + 4] for k in range(0, min(len(packed), 400), 4))) == "".join(coder.decode([packed[:400]]))
    rows = bpe.decode_ids(bpe.encode_texts(odd, model), model).collect()
    assert len(rows) == len(ODD) and all(r["decoded"] == (r["text"] or "") for r in rows)
    assert sorted(rows, key=str) == sorted(bpe.encode_and_decode(odd, model).collect(), key=str)
    assert bpe.encode_and_decode(odd.limit(0), model).count() == 0


def test_near_duplicates(spark, odd):
    draw, texts = random.Random(3), []
    for _ in range(12):
        words = [draw.choice("abcdefgh") + str(draw.randint(0, 40)) for _ in range(draw.randint(2, 80))]
        for _ in range(12):
            texts.append(" ".join(words).title() if draw.random() < 0.3 else " ".join(words))
            words[draw.randrange(len(words))] = f"new{draw.random()}"
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} for w in (t.lower().split() for t in texts)]
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(range(len(texts)), linked)
    rows = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in rows} == {i: (want[i], len(sets[i])) for i in want}
    kept = minhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, 4, 5, 8, None}
    assert minhash.near_duplicates(odd.limit(0)).count() == 0


def test_source_mix_meets_targets(spark, odd):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 9), None if i % 7 == 0 else f"s{i % 3}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = pivotal_mix.mix_sources(docs).collect()
    by = {}
    for r in got:
        size, target, taken = by.get(r["source"], (0, r["target"], 0))
        by[r["source"]] = (size + r["size"], target, taken + r["taken"])
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert sum(t for _, t, _ in by.values()) == pytest.approx(1.5 * sum(s for s, _, _ in by.values()))
    assert all(abs(taken - target) <= 9 and target <= 2 * size + 1e-6 for size, target, taken in by.values())
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, pivotal_mix.mix_sources(docs).collect()), key=str)
    assert pivotal_mix.repeat_documents(odd, pivotal_mix.mix_sources(odd)).columns == odd.columns
    assert pivotal_mix.mix_sources(odd.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, odd):
    draw = random.Random(5)
    words = {"en": "the of and to in is that with for was house water", "de": "der die und in den von zu das mit sich haus wasser", "fr": "le de un et que dans pour pas sur avec maison eau"}
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=draw.randint(3, 60))), lang) for i, lang in enumerate(sorted(words) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = string_kernel.train_language_model(docs.where("doc_id < 200"), docs["doc_id"])
    got = string_kernel.identify_language(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in got]) > 0.97
    marked = string_kernel.identify_language(odd, model).collect()
    assert len(marked) == len(ODD) and all(r["lang_pred"] == "und" and r["score"] == 0 for r in marked if not (r["text"] or "").strip())
    assert string_kernel.train_language_model(docs.limit(0), docs["doc_id"]).predict(["text"]) == (["und"], [0.0])


@pytest.mark.parametrize("lang", [None, "en"])
def test_documents_with_letters_stay_without_labels(spark, lang):
    docs = spark.createDataFrame([(1, "some words", lang), (2, "слова", lang), (3, "12 !", lang), (4, "", lang), (5, None, lang)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_toxicity_learns_pairs_of_terms(spark, odd):
    # Made-up words: only "zog" together with "group" is toxic, either alone is not.
    draw = random.Random(6)
    filler = [a + b for a in "klmnprst" for b in ("abo", "eri", "ulu", "ima")]
    rows, labels = [], []
    for i in range(2400):
        has = draw.random() < 0.5, draw.random() < 0.5
        words = draw.choices(filler, k=12) + ["zog"] * has[0] + ["group"] * has[1]
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(all(has))))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = factorization.score_toxicity(docs, factorization.train_toxicity_model(docs, marks.where("doc_id < 1800"))).collect()
    assert np.mean([r["predicted"] == labels[r["doc_id"]][1] for r in scored if r["doc_id"] >= 1800]) > 0.97
    nothing = factorization.train_toxicity_model(docs, marks.limit(0))
    assert [r["predicted"] for r in factorization.score_toxicity(odd, nothing).collect()] == [0] * len(ODD)


def test_near_vectors(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 16))
    made = [(i, (centres[i % 12] + draw.normal(size=16) * draw.choice([0.1, 0.3])).tolist(), i % 3) for i in range(400)]
    made += [(400, made[0][1], 0), (401, [0.0] * 16, 0), (402, None, 0), (403, [float("nan")] * 16, 0), (404, [None] * 16, 0), (405, made[0][1], None), (406, [1.0], 0), (407, [], 0)]
    cosine = lambda a, b: np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))
    linked = [(a[0], b[0]) for a, b in itertools.combinations(made[:401], 2) if a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    want = groups([m[0] for m in made], linked)
    got = cover_tree.near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (sum(i in pair for pair in linked), want[i]) for i in want}


def test_vectors_of_divided_balls(spark, monkeypatch):
    """Balls of at most 20 vectors, so that the tables hold several levels; among them scaled copies, which no centre tells apart."""
    monkeypatch.setattr(cover_tree, "CHUNK", 20)
    monkeypatch.setattr(cover_tree, "FAN", 4)
    draw = np.random.default_rng(11)
    centres = draw.normal(size=(9, 8))
    made = [(i, (centres[i % 9] + draw.normal(size=8) * draw.choice([0.05, 0.4])).tolist(), "a" if i % 5 else "a.1") for i in range(500)]
    made += [(500 + i, [float(i + 1)] * 8, "a") for i in range(70)] + [(570, [1e200] * 8, "a"), (571, [1e-200] * 8, "a"), (571, [-1e200] * 8, "a")]
    unit = np.array([np.array(v) / np.abs(v).max() for _, v, _ in made])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.array([m[2] for m in made])[:, None] == np.array([m[2] for m in made]))
    root = groups(list(range(len(made))), np.argwhere(near).tolist())
    want = sorted((made[i][0], int(near[i].sum()) - 1, made[root[i]][0]) for i in range(len(made)))
    got = cover_tree.near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>, label string"))
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got.collect()) == want
    assert cover_tree.near_vectors(got.select("vec_id", F.array(F.lit(1.0)).alias("embedding"), F.lit(1).alias("label")).limit(0)).count() == 0


def test_balls_are_sent_once_per_set(spark):
    """60 balls that are all close to each other: each pair is compared once, and no ball is sent more often than there are sets."""
    balls = [f"2/AA.{i}" for i in range(60)]
    pairs = [(a, b) for a, b in itertools.combinations_with_replacement(balls, 2)]
    outer = spark.createDataFrame([("2/AA", [1.0, 2.0])], "ball string, vector array<double>")
    sent = cover_tree._deal(spark.createDataFrame(pairs, "one string, two string"), outer).collect()
    assert sorted((r["ball"], other) for r in sent for other in r["partners"]) == sorted(pairs)
    here = {(r["low"], r["high"], r["ball"]) for r in sent}
    assert all((r["low"], r["high"], other) in here for r in sent for other in r["partners"])
    assert len(here) == len(sent) and max(Counter(r["ball"] for r in sent).values()) <= cover_tree.SETS


def test_main_text_of_held_out_layouts(spark):
    model = page_text.train_page_model(labelled_pages(80))
    right = []
    for html in labelled_pages(60, seed=77):
        page = page_text.parse_page(html)
        right += [(odds >= 0) == truth for text, truth, odds in zip(page.text, page.truth, model.messages(page)[0]) if text is not None]
    assert np.mean(right) > 0.93
    html = "<nav><a>Home</a></nav><article><h1>A &amp; b</h1><script>var t='</p>';</script><p>One \n two.<p>Three.</article><footer>By us.</footer>"
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "old"), (3, "", None)], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages, model).collect()} == {1: "A & b\n\nOne two.\n\nThree.", 2: "", 3: ""}


@pytest.mark.parametrize("icon", ["<svg-icon name='x'></svg-icon>", "<video-player>", "<svg class='x'/>", "<svg />", "<select-menu/>", "<svg><text>no</text></svg>", "<video src='x'>no</video>"])
def test_text_after_an_icon_stays(icon):
    page = page_text.parse_page(f"<header>{icon}</header><article><p>One.</p></article><svg><text>no</text></svg><p>Two.</p>")
    assert [text for text in page.text if text] == ["One.", "Two."]


def test_surrogates_are_distinct_and_consistent(spark):
    for size in (2, 7, 100, 1000):
        moved = [surrogates._permute(b"k", "t", x, size) for x in range(size)]
        assert sorted(moved) == list(range(size)) and all(x != y for x, y in enumerate(moved))
    # Made-up people and numbers.
    text = "Maria Huber (maria@mail.example.com, +1 (446) 555-8962) paid with 4111 1111 1111 1111 from 10.0.0.1. Call 446-555-8962 or MARIA@mail.example.com. Version 1.2.3 of 2024."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "Nothing personal here, 12345.")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = got[1]["text"]
    phones, mails, cards = re.findall(r"[\d()]+\)? ?-?\d{3}-\d{4}", new), re.findall(r"\S+@[\w.]+", new), re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0]
    assert re.sub(r"\D", "", phones[0])[-10:] == re.sub(r"\D", "", phones[1])[-10:] and "555-8962" not in new
    assert mails[0].strip("(.").lower() == mails[1].strip("(.").lower() and "maria" not in new.lower() and new.endswith("Version 1.2.3 of 2024.")
    assert surrogates._luhn(re.sub(" ", "", cards)[:-1]) == int(cards[-1]) and new.split()[0] in surrogates.GENDER["Maria"]
    assert got[2]["text"] is None and got[3]["text"] == "" and got[4]["text"].startswith("Nothing personal here, 12345")
    assert surrogates.surrogate_clashes(docs, "key").count() == 0


@pytest.mark.parametrize(("before", "value", "after"), [
    # Made-up secrets.
    ('token = "', "0123456789abcdef0123456789abcdef01234567", '"###'), ('TOKEN = "', "9A33A8ECF7C5B09FE5949719B6B82BC439E9329B", '"!!'),
    ("Password: '", "correct horse 7", "' is set"), ('{"api_key": "', "k3y-Value", '", "n": 1}'), ("/login?access_token=", "abc123", "&page=2"), ("db.password=", "hunter2", "")])
def test_secrets_are_replaced_in_any_notation(before, value, after):
    text, found = surrogates.replace_entities(b"key", f"See {before}{value}{after}")
    assert text.startswith(f"See {before}") and text.endswith(after) and value not in text
    assert [(kind, entity) for kind, entity, _ in found] == [("secret", value)] and len(text) == len(f"See {before}{value}{after}")


@pytest.mark.parametrize(("text", "parts"), [
    # Made-up people.
    ("Maria Huber came. Huber said so, and HUBER's car left.", ["Maria", "Huber"]), ("Joseph Miller, Charles O'Neill and Emily van Dorn met. O'Neill left.", ["Joseph", "Miller", "Charles", "Neill", "Emily", "Dorn"]),
    ("We asked Dr. Kowalczyk. Then Kowalczyk left.", ["Kowalczyk"]), ("Jean-Pierre Dvořák and John F. McAdam", ["Jean", "Pierre", "Dvořák", "John", "McAdam"]), ("Виктор Орлов ушёл. Орлов сказал.", ["Виктор", "Орлов"])])
def test_every_mention_of_a_person_gets_one_surrogate(text, parts):
    new, _ = surrogates.replace_entities(b"key", text)
    assert not [part for part in parts if part.lower() in new.lower()]
    want = text
    for part in parts:
        made = surrogates._rename(b"key", part)
        want = want.replace(part, made).replace(part.upper(), made.upper())
    assert new == want


def test_first_names_have_one_gender_and_offices_stay():
    assert len(surrogates.GENDER) == sum(map(len, surrogates.FIRST_NAMES))
    text = "Mr President, the General Public License and New York stay."
    assert surrogates.replace_entities(b"key", text) == (text, [])


# Made-up addresses.
@pytest.mark.parametrize("mail", ["иван@почта.рф", "Ιωάννης@ταχυδρομείο.ελ", "用户@例子.公司", "jürgen.groß@example.de", "ъь@ъь.рф", "מיכל@דואר.קום"])
def test_mail_addresses_of_any_script_are_replaced(mail):
    text, [(kind, entity, made)] = surrogates.replace_entities(b"key", f"({mail})")
    assert (kind, entity, text) == ("email", mail, f"({made})") and len(made) == len(mail)
    (user, host), (new_user, new_host) = mail.split("@"), made.split("@")
    assert user != new_user and host != new_host and host.split(".")[-1] == new_host.split(".")[-1]
    assert surrogates.replace_entities(b"key", mail.upper())[0].lower() == made.upper().lower() or "ß" in mail
    assert all(old == new for old, new in zip(mail, made, strict=True) if not old.isalnum())


def test_letters_outside_the_alphabets_keep_entities_apart():
    letters = "абвъьіїєґ"
    made = {surrogates._reshape(b"key", "surname", a + b, surrogates.SOUNDS) for a in letters for b in letters}
    assert len(made) == len(letters) ** 2
    assert surrogates.replace_entities(b"key", "_@-.de password=***") == ("_@-.de password=***", [])


def test_section_tokens_add_up(spark, odd, model):
    text = "One line\n\n\nTwo  lines é🙂\nlast"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, last = (token_spans.count_section_tokens(docs, model, border=r"\n", rule=rule).collect() for rule in ("first", "last"))
    total = len(b"".join(bpe.BytePairs(model).encode(text))) // 4
    for rows in (first, last):
        assert sum(r["n_tokens"] for r in rows) == total and sum(r["n_chars"] for r in rows) == len(text)
    assert [r["n_tokens"] for r in first] != [r["n_tokens"] for r in last]
    assert token_spans.count_section_tokens(odd, model).select("doc_id").distinct().count() == 7


@pytest.mark.parametrize("html", ["<p title=it's>One.</p><p>Don't go.</p>", "<p class=\"x>One.</p><p>Don't go.</p>", "<p class='x>One.</p><p id=\"y\">Don't go.</p>",
                                  "<p class='x' title=\"a > b\">One.</p><p data-x='<b>'>Don't go.</p>", "<p class=\"x\"id='y'>One.</p><p =>Don't go."])
def test_quotes_in_tags_hide_no_text(html):
    assert [text for text in page_text.parse_page(html).text if text] == ["One.", "Don't go."]


def test_secrets_stay_apart():
    # Made-up secrets: all of up to two letters and digits, small and capital.
    signs = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    short = [*signs, *(a + b for a in signs for b in signs)]
    made = [surrogates.surrogate(b"key", "secret", text) for text in short]
    assert len(set(made)) == len(short) and sum(a == b for a, b in zip(made, short)) <= 2


@pytest.mark.parametrize(("text", "kind", "entity"), [
    # Made-up data of people.
    ("Please call 555-8962 now.", "phone", "555-8962"), ("Tel: 030 1234567.", "phone", "030 1234567"), ("From 2001:db8:0:1::42 on.", "ip6", "2001:db8:0:1::42"),
    ("Authorization: Bearer abcDEF123.456-789_x", "secret", "abcDEF123.456-789_x"), ("She lives at 221 Old Mill Road, upstairs.", "address", "221 Old Mill Road"),
    ("Er wohnt Lindenstraße 12a in Ulm.", "address", "Lindenstraße 12a")])
def test_more_kinds_of_personal_data_are_replaced(text, kind, entity):
    new, found = surrogates.replace_entities(b"key", text)
    assert [(k, e) for k, e, _ in found] == [(kind, entity)] and entity not in new and len(new) == len(text)


@pytest.mark.parametrize("text", ["Virginia Beach and Austin Texas have a Grace Period.", "Pages 100-2000 at 12:30:45 in std::vector, 10 Small Rooms."])
def test_places_and_plain_numbers_stay(text):
    assert surrogates.replace_entities(b"key", text) == (text, [])


def test_toxicity_learns_words_that_say_nothing_alone(spark):
    # Made-up words: a text is toxic if it has one of "zog" and "group" without the other.
    draw = random.Random(8)
    filler = [a + b + c for a in "klmnprst" for b in ("abo", "eri", "ulu", "ima") for c in ("", *"bcdfghjklmnp")] + [f"{a}{b}ox" for a in "bcdfghj" for b in ("aba", "ere", "ili", "omo")]
    rows, labels = [], []
    for i in range(3000):
        has = draw.random() < 0.5, draw.random() < 0.5
        words = draw.choices(filler, k=25) + ["zog"] * has[0] + ["group"] * has[1]
        rows.append((i, " ".join(words)))
        labels.append((i, int(has[0] != has[1])))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = factorization.train_toxicity_model(docs, marks.where("doc_id < 2400"), features=100)
    scored = factorization.score_toxicity(docs, model).collect()
    assert np.mean([r["predicted"] == labels[r["doc_id"]][1] for r in scored if r["doc_id"] >= 2400]) > 0.9
    # The score is the plain sum over single terms and over all pairs of them.
    found = sorted({model.slots[t] for w in rows[0][1].split() for t in factorization.terms(w) if t in model.slots})
    margin = model.bias + sum(model.weights[a] for a in found) + sum(model.factors[a] @ model.factors[b] for a, b in itertools.combinations(found, 2))
    assert next(r["score"] for r in scored if r["doc_id"] == 0) == pytest.approx(1 / (1 + np.exp(-margin)))
    assert factorization.score_toxicity(docs.limit(0), factorization.train_toxicity_model(docs.limit(0), marks)).count() == 0
