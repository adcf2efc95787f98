"""Token alignment, fingerprint groups and fill-in-the-middle against plain versions of what they compute."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointframe.llm import fill_in_middle, similar_fingerprints, token_alignment

WORD = r"[^\x20\x09-\x0D]+"
UNIT = rf"[\x20\x09-\x0D]*{WORD}|[\x20\x09-\x0D]+"
ROWS = "doc_id long, text string, mark string, n long, place int, part int, output string, component string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["plant", "Sensor", "naïve", "größer", "東京", "x1", "12345", "it's", "don't", "end.", "🙂", "-", "a b"]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(30)]
    copies = [prose[0], prose[0] + " end", prose[1].upper()]
    odd = [None, "", " ", "  \n\t ", "one", "two words", "Two  Words\n", " lead and trail  ", "tab\tline\r\nend", "a <P> b <S> c",
           "cut < P> M> <", "<|endoftext|> and <s> are plain text", "▁ the mark of a space", "² ½ é", "nul \x00 in text",
           "w" * 3000, " ".join(rng.choices(words, k=60_000))]
    made = list(enumerate(prose + copies + odd))
    return made + [made[0], made[-1], (None, "no id here"), (-7, prose[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, "m", 1, 2, 3, "o", "c") for t in texts], ROWS).repartition(5)


# --- fill in the middle ---------------------------------------------------------------------------

def plain_fill(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text, text
    i, j = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:i], units[i:j], units[j:]))
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_middles_move_and_come_back(docs, texts):
    got = Counter(map(tuple, fill_in_middle.with_restored(fill_in_middle.fill_in_middle(docs)).collect()))
    assert got == Counter(plain_fill(*t) for t in texts)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("text", ["", "a", "<", "a b", "S> <M b> c <P", "é ß 東 🙂 ", " \n"])
def test_every_cut_is_undone(text):
    seen = set()
    for doc_id in range(300):
        _, form, _, _, output = fill_in_middle.fill(text.encode(), doc_id)
        assert fill_in_middle.restore(output, form).decode() == text
        seen.add(output)
    assert len(seen) > len(text) // 2


# --- fingerprints ---------------------------------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(marks):
    group = {m: m for m in marks}

    def root(m):
        while group[m] != m:
            m = group[m]
        return m

    ordered = sorted(marks)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    return {m: root(m) for m in marks}


def test_documents_group_as_by_all_pairs(docs, texts):
    marks = [(doc_id, plain_fingerprint(text)) for doc_id, text in texts]
    groups, least = groups_by_all_pairs({m for _, m in marks}), {}
    for doc_id, m in marks:
        if doc_id is not None:
            least[groups[m]] = min(doc_id, least.get(groups[m], doc_id))
    got = Counter((r.doc_id, r.mark % (1 << 64), r.component_id) for r in similar_fingerprints.similar_documents(docs).collect())
    assert got == Counter((doc_id, m, least.get(groups[m])) for doc_id, m in marks)


def test_crowded_segments_lose_no_link(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(4)]
    marks = set(base) | {base[0] ^ 1 << a ^ 1 << b for a in range(40) for b in range(a)} | {rng.getrandbits(64) for _ in range(300)}
    marks |= {m ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for m in list(marks)[:200]}
    signed = {m - (m >> 63 << 64) for m in marks}
    links = similar_fingerprints.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "mark long")).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in links)
    got = {m: m for m in signed}

    def root(m):
        while got[m] != m:
            m = got[m]
        return m

    for r in links:
        got[root(r.a)] = root(r.b)
    want = groups_by_all_pairs(marks)
    joined = {(root(m), want[m % (1 << 64)]) for m in signed}
    assert len(joined) == len({a for a, _ in joined}) == len({b for _, b in joined})


# --- token alignment ------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/{token_alignment.BYTE_LEVEL_FILE}", f"{folder}/{token_alignment.PIECE_FILE}"


def plain_alignment(texts, files):
    """Whole texts encoded at once, tokens compared one by one."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters, extra = {}, 256
    for b in range(256):
        if chr(b).isprintable() and chr(b) != " ":
            letters[chr(b)] = b
        else:
            letters[chr(extra)], extra = b, extra + 1
    found, pairs = [], Counter()
    for doc_id, text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        own_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        own_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                 for p in map(second.id_to_piece, b)]
        if b"".join(own_a) != (" " + text).encode() if text else True:
            a = b = []
        elif b"".join(own_b) != (" " + text).encode():
            a = b = []
        ends_a, ends_b = [0], [0]
        for token in own_a if a else []:
            ends_a.append(ends_a[-1] + len(token))
        for token in own_b if b else []:
            ends_b.append(ends_b[-1] + len(token))
        links, j = [], 0
        for i in range(len(a)):
            while j and ends_b[j] > ends_a[i]:
                j -= 1
            while j < len(b) and ends_b[j] < ends_a[i + 1]:
                if ends_b[j + 1] > ends_a[i]:
                    links.append((a[i], b[j]))
                j += 1
        common = sorted(set(ends_a) & set(ends_b))
        groups = [",".join(map(str, a[ends_a.index(lo):ends_a.index(hi)])) + "|" + ",".join(map(str, b[ends_b.index(lo):ends_b.index(hi)]))
                  for lo, hi in zip(common, common[1:])] if len(a) < 5000 else None
        found.append((doc_id, len(a), len(b), len(common) - 1, groups, links))
        pairs.update(links)
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    return [(doc_id, n_a, n_b, n, None if groups is None else ";".join(groups), len(links),
             sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links))
            for doc_id, n_a, n_b, n, groups, links in found]


def test_alignment_matches_whole_texts(docs, texts, vocabularies):
    got = token_alignment.align(docs, *vocabularies).collect()
    want = plain_alignment(texts, vocabularies)
    long = {doc_id for doc_id, *_, groups, _, _, _ in want if groups is None}
    assert Counter((*r[:4], None if r.doc_id in long else r.groups, *r[5:]) for r in got) == Counter(want)
    assert any(r.n_a == 0 for r in got if r.groups == "") and any(r.n_groups < min(r.n_a, r.n_b) for r in got)


def test_runs_merge_in_several_passes(docs, vocabularies, monkeypatch):
    want = Counter(map(tuple, token_alignment.align(docs, *vocabularies, digest=True).collect()))
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 5)
    assert Counter(map(tuple, token_alignment.align(docs.repartition(7), *vocabularies, digest=True).collect())) == want


def test_tables_without_rows(spark, vocabularies):
    empty = spark.createDataFrame([], ROWS)
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert token_alignment.align(empty, *vocabularies).count() == 0
    assert {tuple(r) for r in token_alignment.align(nothing, *vocabularies).collect()} == {(i, 0, 0, 0, "", 0, 0, 0) for i in (1, 2)}
    assert similar_fingerprints.similar_documents(empty).count() == 0
    assert {tuple(r) for r in similar_fingerprints.similar_documents(nothing).collect()} == {(1, 0, 1), (2, 0, 1)}
    assert fill_in_middle.with_restored(fill_in_middle.fill_in_middle(empty)).agg(F.count("*")).first()[0] == 0
