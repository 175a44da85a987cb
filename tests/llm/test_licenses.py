import random
import re

from ordertide.llm.license_notices import NOTICES
from ordertide.llm.licenses import find_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain(text):
    """Licenses whose notice has 80 % of its shingles within as many words as it has, and more than any
    notice of another license that has half of them but not all."""
    have, found = shingles(text), set()
    for name, notice in NOTICES:
        wanted = set(shingles(notice))
        others = [set(shingles(text)) for other, text in NOTICES if other != name]
        rivals = [other for other in others if len(wanted) / 2 <= len(wanted & other) < len(wanted)]
        windows = (set(have[i : i + len(wanted)]) for i in range(max(1, len(have))))
        if any(len(w & wanted) >= 0.8 * len(wanted) and all(len(w & r) < len(w & wanted) for r in rivals) for w in windows):
            found.add(name)
    return found


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(4)
    words = "the of license under version software any copy is permitted free rights to use".split()
    filler = lambda n: " ".join(rng.choices(words, k=n))
    texts = [None, "", "Licensed under", filler(3000)]
    for _, notice in NOTICES:
        changed = notice.split()
        if len(changed) > 40:
            changed[20] = "changed"  # a few shingles of a long notice may differ
        texts += [notice, f"{filler(rng.randrange(200))}\n{notice.upper()}\n{filler(rng.randrange(99))}", f"{filler(70)} {' '.join(changed)} {filler(9)}"]
    texts.append("\n".join(notice for _, notice in NOTICES))
    texts.append(" ".join(NOTICES[1][1].split()[:30]))  # a part is not the notice, but has the short one
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, span string")
    found = {}
    for row in find_licenses(docs).collect():
        assert row.license not in found.setdefault(row.doc_id, set())
        found[row.doc_id].add(row.license)
    assert found == {i: plain(t) for i, t in enumerate(texts) if plain(t)}


def licenses_of(spark, texts):
    found = [set() for _ in texts]
    for row in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[row.doc_id].add(row.license)
    return found


def test_versions_are_told_apart(spark):
    gpl = "It is licensed under the GNU General Public License, version %s."
    lesser = "It is licensed under the GNU Lesser General Public License, version 3."
    texts = [gpl % 2, gpl % 3, lesser, gpl % 2 + lesser, gpl % 2 + gpl % 3, gpl % 2 + (gpl % 3).replace("licensed", "distributed"), gpl % 9]
    assert licenses_of(spark, texts) == [
        {"GPL-2.0"}, {"GPL-3.0"}, {"LGPL-3.0"}, {"GPL-2.0", "LGPL-3.0"}, {"GPL-2.0", "GPL-3.0"}, {"GPL-2.0", "GPL-3.0"}, set()]


def test_each_notice_is_of_one_license(spark):
    around = "Some words before it. %s And some words after it."
    assert licenses_of(spark, [around % notice for _, notice in NOTICES]) == [{name} for name, _ in NOTICES]
    assert {"GPL-2.0", "AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "ISC", "EPL-2.0", "Unlicense", "CC0-1.0"} <= {name for name, _ in NOTICES}


def test_headers_of_two_licenses_in_one_file(spark):
    headers = {name: notice for name, notice in NOTICES if notice.startswith("This program is free software:")}
    pairs = [(a, b) for a in headers for b in headers if a < b]
    assert len(headers) == 5 and licenses_of(spark, [f"{headers[a]}\n{headers[b]}" for a, b in pairs]) == [{a, b} for a, b in pairs]


def test_odd_tables(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([(1, notice), (1, notice), (1, "nothing"), (None, "x " * 100_000 + notice)], "doc_id long, text string")
    rows = find_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.license, r.contained, r.first_word) for r in rows) == [(0, "MIT", 1.0, 100_000), (1, "MIT", 1.0, 0)]
    assert find_licenses(docs.limit(0)).count() == find_licenses(docs, notices=[]).count() == 0
