"""Corpus operators against brute force on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from contrail.llm import cross_polytope, exact, langid, main_text, minhash, mixing, packing, passages, personal_data, repeats

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su", "ta") for b in ("n", "rt", "sh", "lk", "nd", "", "pp")]
ODD_TEXTS = [None, "", " \t\n ", "...", "One", "one", "ONE", "é É", "x" * 5000, "a " * 3000]
DOCS = "doc_id long, text string, source string, lang string, kept boolean, digest string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose, near copies, shared passages and odd rows, with columns named like the operators' own."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(60)]
    for text in texts[:25]:
        words = text.split()
        for changes in (0, 1, 4):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    passage = prose(rng, 70)
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(12)]
    texts += ODD_TEXTS + ODD_TEXTS[:5]
    rng.shuffle(texts)
    return [(k, t, rng.choice(["a", "b", "hot", "hot", None]), rng.choice(["en", None]), None, "mine") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(ids, linked) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed = changed or label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_exact_groups_match_brute_force(docs, rows, empty):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lower(text)].append(doc_id)
    expected = {(i, max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for i in own}
    for support in (0.5, 0.01):
        assert {tuple(r) for r in exact.exact_groups(docs, support=support).collect()} == expected
    kept = exact.drop_exact_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(own) for own in groups.values())
    assert exact.exact_groups(empty).count() == 0


def test_exact_groups_have_a_row_for_each_document(spark):
    frame = spark.createDataFrame([(None, "Same"), (None, "same"), (None, "SAME"), (4, "b"), (4, "b")], "doc_id long, text string")
    found = exact.exact_groups(frame).collect()
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in found) == [(0, 3, False), (0, 3, False), (0, 3, True), (4, 2, False), (4, 2, True)]


def test_near_duplicates_match_brute_force(docs, rows, empty):
    def shingles(text, n):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()

    sets = {r[0]: shingles(r[1], 3) for r in rows}
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    label = components(sets, linked)
    expected = {(i, len(sets[i]), label[i], label[i] == i) for i in sets}
    for block in (2048, 4):
        found = minhash.near_duplicates(docs, shingle_words=3, percent=85, block=block)
        assert {tuple(r) for r in found.collect()} == expected
    assert minhash.near_duplicates(empty).count() == 0
    assert minhash.drop_near_copies(docs).columns == docs.columns


def test_large_group_just_below_the_threshold(spark):
    """A template with slots: hundreds of texts at 70 to 84 percent, of which few pairs reach 85."""
    rng = random.Random(21)
    frame_words = prose(rng, 120).split()
    texts = []
    for k in range(300):
        words = list(frame_words)
        for slot in (10, 40, 70, 100)[: 3 + k % 2]:
            words[slot] = rng.choice(WORDS[:8])
        texts.append(" ".join(words))
    shingles = [{tuple(t.split()[k : k + 3]) for k in range(118)} for t in texts]
    linked = [(a, b) for a in range(300) for b in range(a) if 100 * len(shingles[a] & shingles[b]) >= 92 * len(shingles[a] | shingles[b])]
    label = components(range(300), linked)
    assert len(set(label.values())) > 5
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (2048, 40):
        found = minhash.near_duplicates(frame, shingle_words=3, percent=92, block=block).collect()
        assert {r.doc_id: r.component_id for r in found} == label


def test_near_duplicates_of_both_texts_of_one_id_are_linked(spark):
    rng = random.Random(12)
    texts = [prose(rng, 200) for _ in range(6)]
    rows = [(1, t) for t in texts] + [(k + 2, t + " more") for k, t in enumerate(texts)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {1}


def test_repeated_strings_match_brute_force(docs, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = collections.Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199))
    expected = set()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 2, dtype=bool)
        for p in range(len(text) - 199):
            if count[text[p : p + 200]] > 1:
                gone[p + 1 : p + 201] = True
        left = bytes(b for b, g in zip(text, gone[1:], strict=False) if not g)
        expected.add((doc_id, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(left).hexdigest()))
    for most in (50_000, 3):
        assert {tuple(r)[:5] for r in repeats.remove_repeats(docs, most_in_task=most).collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_shared_passages_are_found(docs, rows, empty):
    places = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        for k in range(len(words) - 59):
            if len(set(words[k : k + 60])) > 30:
                places[tuple(words[k : k + 60])].add(doc_id)
    shared = {i for own in places.values() if len(own) > 1 for i in own}
    found = passages.near_duplicate_passages(docs).collect()
    assert shared <= {r.doc_id for r in found} | {r.match_doc_id for r in found}
    assert all(r.similarity >= 0.8 and r.n_words >= 50 and r.doc_id != r.match_doc_id for r in found)
    assert passages.near_duplicate_passages(empty).count() == 0


def test_passages_between_frequent_lines_are_found(spark):
    """Copies are linked although far more documents share only a line or one half of them."""
    rng = random.Random(8)
    line, halves = prose(rng, 18), [[prose(rng, 26) for _ in range(6)] for _ in range(2)]
    texts = [f"{prose(rng, 30)} {line} {prose(rng, 30)}" for _ in range(40)]
    texts += [f"{prose(rng, 9)} {a} {b} {prose(rng, 9)}" for a in halves[0] for b in halves[1]]
    pairs = set()
    for k in range(40):
        words = f"{prose(rng, 16)} {line} {prose(rng, 16)}".split() if k % 2 else [*halves[0][k % 6].split(), *halves[1][k // 7].split()]
        if k % 2:
            pairs.add((len(texts) + 1, len(texts)))
        texts += [f"{prose(rng, 20)} {' '.join(words)} {prose(rng, 20)}" for _ in range(2)]
    found = passages.near_duplicate_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert pairs <= {(r.doc_id, r.match_doc_id) for r in found.collect()}


def test_one_changed_word_never_hides_a_passage(spark):
    """Passages of 50 words at the least similarity, wherever the change is."""
    rng = random.Random(9)
    texts = []
    for k in range(300):
        words = prose(rng, 50).split()
        changed = [*words[: k % 50], "changed", *words[k % 50 + 1 :]]
        texts += [f"{prose(rng, 30)} {' '.join(w)} {prose(rng, 30)}" for w in (words, changed)]
    found = passages.near_duplicate_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 600, 2))


def test_every_two_similar_passages_are_linked(spark):
    """Copies that drift apart: neighbours are similar, the first and the last are not."""
    rng = random.Random(12)
    words = prose(rng, 60).split()
    passages_of = [list(words)]
    for k in range(1, 6):
        words[10 * k - 4] = f"changed{k}"
        passages_of.append(list(words))
    texts = [f"{prose(rng, 30)} {' '.join(own)} {prose(rng, 30)}" for own in passages_of]

    def shingles(own):
        return {tuple(own[k : k + 5]) for k in range(len(own) - 4)}

    sets = [shingles(own) for own in passages_of]
    similar = {(a, b) for a in range(6) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(k + 1, k) for k in range(5)} <= similar and (5, 0) not in similar
    found = passages.near_duplicate_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert passage_classes(found.collect()) == components(range(6), similar)


def passage_classes(found) -> dict:
    """Class of each document, which all its rows must agree on."""
    classes = {(i, r.component_id) for r in found for i in (r.doc_id, r.match_doc_id)}
    assert len(classes) == len(dict(classes))
    return dict(classes)


def test_near_copies_are_linked_without_all_pairs(spark):
    """Each of many near copies has its class, and the rows grow with the copies and not with their pairs."""
    rng = random.Random(31)
    texts = []
    for _ in range(2):
        words = prose(rng, 200).split()
        for k in range(80):
            texts.append(" ".join([*words[: 2 * k], f"changed{k}", *words[2 * k + 1 :]]))
    found = passages.near_duplicate_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert passage_classes(found) == {k: k // 80 * 80 for k in range(160)}
    assert len(found) < 5 * len(texts)


def test_copies_far_from_the_first_are_linked_once_for_each_class(spark):
    """Changed copies that match only some members of a large class add one link each, not one for every member."""
    rng = random.Random(33)
    words = prose(rng, 160).split()
    texts = [" ".join([*words[:20], f"first{k}", *words[21:]]) for k in range(60)]
    # These keep 54 words, one changed, and the 60 texts above all have them. The first text of the table does not.
    for k in range(20):
        kept = [*words[60:87], f"second{k}", *words[88:114]]
        texts.append(f"{prose(rng, 40)} {' '.join(kept)} {prose(rng, 40)}")
    texts.insert(0, f"{prose(rng, 40)} {' '.join(words[60:87])} {prose(rng, 40)} {' '.join(words[88:114])} {prose(rng, 40)}")
    found = passages.near_duplicate_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert passage_classes(found) == dict.fromkeys(range(1, 81), 1)
    assert len(found) < 3 * len(texts)


def test_passage_classes_match_brute_force_where_words_repeat(spark):
    """Texts of a few words over and over, and pieces of common prose between them."""
    rng = random.Random(32)
    pieces = [prose(rng, n).split() for n in (24, 30, 36, 52)]
    texts = []
    for _ in range(36):
        words = []
        while len(words) < 90:
            words += rng.choice(pieces) if rng.random() < 0.4 else [rng.choice(WORDS[:12])] * rng.randrange(8, 60)
        texts.append(words)

    def windows(words):
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        return {frozenset(runs[k : k + 46]) for k in range(len(runs) - 45)}

    sets = [windows(words) for words in texts]
    similar = [(a, b) for a in range(36) for b in range(a) if any(len(x & y) >= 0.8 * len(x | y) for x in sets[a] for y in sets[b])]
    frame = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    classes = passage_classes(passages.near_duplicate_passages(frame).collect())
    assert len(set(components(range(36), similar).values())) > 3
    assert all(classes[a] == classes[b] for a, b in similar)


def test_a_passage_that_stands_twice_in_the_other_text_is_found():
    rng = np.random.default_rng(5)
    passage, *others = (rng.integers(1, 1 << 60, size=n, dtype=np.uint64) for n in (56, 100, 30, 30))
    here = np.concatenate([others[1], passage, others[2]])
    there = np.concatenate([passage, others[0], passage])
    assert [(a, b, like) for a, b, _, _, like in passages.similar_parts(here, there, 46, 0.8)] == [(30, 85, 1.0)]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base[:20] + rng.normal(size=(20, 16)) * s for s in (0.05, 0.2, 0.3)])
    vectors = [v.astype(np.float32).tolist() for v in (*base, *near, base[0], base[0] * 2)]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:-6])}
    linked = [(a, b) for a in good for b in good if a < b and good[a] @ good[b] >= 0.95]
    label = components(range(len(vectors)), linked)
    links = collections.Counter(i for pair in linked for i in pair)
    expected = {(i, links[i], label[i], label[i] == i) for i in label}
    for block in (1024, 3):
        assert {tuple(r) for r in cross_polytope.link_vectors(frame, tables=8, block=block).collect()} == expected
    assert cross_polytope.link_vectors(frame.limit(0)).count() == 0


def test_personal_data_matches_plain_patterns():
    def plain(text):
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
            yield "email", m.start(), m.end()
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(p) <= 255 for p in m[0].split(".")):
                yield "ip", m.start(), m.end()
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and personal_data.luhn(digits):
                yield "card", m.start(), m.end()
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield "phone", m.start(), m.end()

    rng, cues = random.Random(1), personal_data.automaton()
    pieces = ["1", "25", "256", ".", "@", "a", "b-", "+", "-", " ", "(", "4111111111111111", "://", ":", "é", "x.y", "+49"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(16)))
        assert [s for s in personal_data.spans(text, cues) if s[0] in personal_data.BASE_KINDS] == list(plain(text)), text
    assert personal_data.spans("1.2.3." + "0" * 5000 + "4", cues) == [("ip", 0, 5007)]
    # A published example account and an invented login.
    found = personal_data.spans("IBAN: GB82 WEST 1234 5698 7654 32, ftp://me:secret@host.example", cues)
    assert {k for k, _, _ in found} >= {"iban", "login"}


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    found = packing.pack_documents(docs, file, block=16).collect()
    at, sequences = collections.defaultdict(int), collections.defaultdict(int)
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.doc_tokens == len(whole[r.doc_id])
        ids = np.array(whole[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert r.ids_crc32 == __import__("zlib").crc32(ids.tobytes())
        at[r.doc_id] += r.length
    assert dict(at) == {i: len(ids) for i, ids in whole.items()}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 1024 and sum(n < 1024 for n in sequences.values()) <= 5
    assert packing.pack_documents(empty, file).count() == 0


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(1).integers(1, 100, size=200).tolist()
    sums = np.bincount(packing.divide(sizes, 7), weights=sizes, minlength=7)
    assert sums.max() - sums.min() <= 2


def test_languages_learned_from_labels(spark, empty):
    rng = random.Random(3)
    sounds = {"aa": "bcdf", "bb": "klmn", "cc": "prst"}
    rows = [
        (lang, " ".join("".join(rng.choice(own) + rng.choice("aeiou") for _ in range(3)) for _ in range(rng.randrange(2, 60))))
        for lang, own in sounds.items() for _ in range(60)
    ]
    frame = spark.createDataFrame([*rows, ("aa", None), (None, "12 !"), ("bb", "")], "lang string, text string")
    model = langid.learn_languages(spark.createDataFrame(rows[::2], "lang string, text string"))
    found = frame.select("lang", "text", langid.language_of(model, frame["text"]).alias("p")).select("lang", "text", "p.*").collect()
    real = [r for r in found if r.text and re.search("[a-z]", r.text)]
    assert np.mean([r.lang_pred == r.lang for r in real]) > 0.97
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r not in real)
    assert langid.in_known_language(frame, model).count() == len(real)
    assert langid.in_known_language(empty, langid.learn_languages(empty)).count() == 0


def test_only_text_near_a_learned_language_is_kept(spark, empty):
    rng = random.Random(6)
    words = ["".join(rng.choice("bcdf") + rng.choice("aeiou") for _ in range(3)) for _ in range(400)]
    # Random letters, made up for this test.
    junk = " ".join("".join(rng.choice("qxzjkvwp") for _ in range(7)) for _ in range(40))
    frame = spark.createDataFrame([("aa", " ".join(words[:300])), ("bb", "klimon nomilk lokin " * 40), (None, " ".join(words[300:])), (None, junk), (None, "12 !")], "lang string, text string")
    kept = langid.in_known_language(frame, langid.learn_languages(frame))
    assert {r.text for r in kept.collect()} == {r.text for r in frame.collect()[:3]}
    assert langid.in_known_language(frame, langid.learn_languages(empty)).count() == 4


def test_mix_meets_targets(docs, rows, empty):
    decisions, limits = mixing.mix_sources(docs)
    found = {r.doc_id: r for r in decisions.collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {i: r["size"] for i, r in found.items()} == size
    sources = collections.defaultdict(list)
    for i, _, source, *_ in rows:
        sources[source].append(i)
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    total = {s: sum(size[i] for i in own) for s, own in sources.items()}
    target, left = {}, 1.5 * sum(total.values())
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    while True:
        level = left / sum(weight[s] for s in order if s not in target)
        full = [s for s in order if s not in target and 2 * total[s] < level * weight[s]]
        if not full:
            target |= {s: level * weight[s] for s in order if s not in target}
            break
        for s in full:
            target[s] = 2.0 * total[s]
            left -= target[s]
    for s, own in sources.items():
        assert all(abs(found[i].target - target[s]) < 1e-6 for i in own)
        assert abs(sum(found[i].taken for i in own) - target[s]) <= max(size[i] for i in own)
    taken = collections.Counter(r.doc_id for r in mixing.take_mix(docs, limits).collect())
    assert all(taken[i] == r.copies <= 2 for i, r in found.items())
    assert mixing.mix_sources(empty)[0].count() == 0


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("<p>Hello there", "Hello there"), ("<script>var a='<p>x</p>'</script>", ""),
    ("<nav><a href=1>Home</a></nav><article><h1>T &eacute;</h1><p>One\n  two.<p>Three.</article><footer>(c)</footer>", "T é\nOne two.\nThree."),
    ("<div class=content><p>Body text of it.</p></div><div class='comments'><p>A reader says a long thing about it all.</p></div>",
     "Body text of it."),
    ("<article class='post category-social tag-search'><section id=related-work><h2 id=search>Related work</h2><p>Others did this "
     "before.</p></section><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p></article>"
     "<div class=related-posts><p>Read this other story too.</p></div>", "Related work\nOthers did this before.\nSo x=2 holds."),
    ("<article><p>One <select><option>a</select> two</p><p>Next paragraph of it.</article>", "One two\nNext paragraph of it."),
    ("<article><p title=it's>First one of them.</p><p>Second one isn't.</p></article>", "First one of them.\nSecond one isn't."),
    ('<article><p class="a"">First one of them.</p></article>', "First one of them."),
    ("<article><div class='ad-slot'>Buy</div><p title='a > b'>First one of them.</p></article>", "First one of them."),
    ("<article><p>First one of them.</p></article>" + "<a " * 300_000, "First one of them."),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_minimum_cut_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 1.5) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(side, scores=scores, edges=edges):
            return sum(abs(s) for s, content in zip(scores, side, strict=True) if (s > 0) != content) + sum(
                c for (a, b), c in edges.items() if side[a] != side[b]
            )

        best = min(cost([bool(bits >> k & 1) for k in range(n)]) for bits in range(1 << n))
        assert cost(main_text.content_side(list(scores), dict(edges))) == pytest.approx(best)


def test_main_text_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Some words here</p>"), (None, None, None)], "page_id long, url string, html string")
    assert {tuple(r) for r in main_text.extract_main_text(pages).collect()} == {(1, "u", "Some words here", 15), (None, None, "", 0)}
