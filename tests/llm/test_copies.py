"""Passages, near copies, lines, licences and benchmark leaks against plain
versions of the same rules."""

import collections
import random
import re
import textwrap
from pathlib import Path

import pytest

from tenantlake.llm import licence_scan, near_duplicates
from tenantlake.llm.components import connected_components
from tenantlake.llm.contamination import benchmark_overlap, hit_words
from tenantlake.llm.licence_scan import find_licences, known_licences
from tenantlake.llm.line_templates import drop_recurring_lines
from tenantlake.llm.near_duplicates import similar_documents
from tenantlake.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_earlier_passages(rows, window):
    first = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), (doc, k))
    result = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] != (doc, k):
                gone.update(range(k, k + window))
        result[doc] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


@pytest.mark.parametrize("window", [3, 20])
def test_passages(documents, unique_rows, window):
    found = [tuple(r) for r in remove_repeated_passages(documents, window).collect()]
    assert len(found) == documents.count()
    assert {r[0]: r[1:] for r in found if r[0] is not None} == without_earlier_passages(unique_rows, window)


def groups(rows, length, percent):
    sets, holders, parent = {}, collections.defaultdict(list), {doc: doc for doc, _ in rows}
    for doc, text in rows:
        words = WORD.findall((text or "").translate(SMALL))
        sets[doc] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()

    def top(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for doc, shingles in sets.items():
        common = collections.Counter(other for s in shingles for other in holders[s])
        for other, n in common.items():
            if 100 * n >= percent * (len(shingles) + len(sets[other]) - n):
                a, b = sorted((top(doc), top(other)))
                parent[b] = a
        for s in shingles:
            holders[s].append(doc)
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


@pytest.mark.parametrize("length, percent, tile", [(3, 90, 1 << 21), (5, 80, 1 << 21), (5, 80, 500)])
def test_near_copies(documents, unique_rows, length, percent, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    rows = documents.where("doc_id is not null")
    found = [tuple(r) for r in similar_documents(rows, length, percent).collect()]
    assert len(found) == rows.count()
    assert {r[0]: r[1:] for r in found} == groups(unique_rows, length, percent)


def test_near_copies_without_id(documents):
    assert similar_documents(documents).count() == documents.count()


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, 99), (99, 100), (7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(1, 61)} | {(100, 99)}


def leaks(rows, items):
    windows, sizes = collections.defaultdict(set), set()
    for item, text in items:
        words = PLAIN_WORD.findall((text or "").translate(SMALL))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            sizes.add(size)
            windows[tuple(words[k:k + size])].add(item)
    result = {}
    for doc, text in rows:
        words, hit, found = PLAIN_WORD.findall((text or "").translate(SMALL)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    found |= own
                    hit.update(range(k, k + size))
        result[doc] = (len(words), len(hit), found)
    return result


def test_benchmark_leaks(spark, documents, unique_rows):
    texts = [t for _, t in unique_rows if t and len(t.split()) > 30]
    items = [("long", " ".join(texts[0].split()[3:25])), ("again", " ".join(texts[0].split()[3:25])), ("ten", " ".join(texts[3].split()[:10]).upper()),
             ("short", "The tree of"), ("one", "éa"), ("repeats", "word " * 12), ("none", None), ("blank", " .,"), ("absent", "zz " * 15)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_overlap(documents, benchmark).withColumn("n_hit", hit_words()).collect()
    assert len(found) == documents.count()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], {i for s in r["spans"] for i in s["items"]}) for r in found if r["doc_id"] is not None}
    assert got == leaks(unique_rows, items)


def test_recurring_lines(spark, documents):
    # Invented notices: the same but for a date and a name.
    rows = [(k, f"Posted on 2026-01-{k:02d} by user{k} in news\nstory {'a' * k} {'b' * k}\nSeen at the {chr(96 + k)} corner\nAll rights reserved.") for k in range(1, 13)]
    rows += [(20, None), (21, ""), (22, "All rights reserved."), (None, "All rights reserved.")]
    found = dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), 10, 0.7).collect())
    assert found[1] == rows[0][1]
    assert found[5] == "story aaaaa bbbbb"
    assert found[20] is None and found[21] == "" and found[22] == "" and found[None] == "All rights reserved."
    kept = drop_recurring_lines(documents, 1000)
    assert kept.columns == documents.columns and kept.exceptAll(documents).count() == 0 and kept.count() == documents.count()


@pytest.mark.parametrize("size", [100, 3000])
def test_recurring_lines_with_frequent_field_values(spark, size):
    # Invented bylines: ten first names, ten last names.
    names = ["Ada", "Ben", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hana", "Ivo", "Jo"]
    byline = "This article was written by {} {}son for our weekly newsletter readers"
    made = random.Random(5)
    rows = [(k, byline.format(names[k % 10], names[k // 10 % 10]) + f"\nThis article was {' '.join(made.choices('abcdefghijklmnopqrst', k=9))}")
            for k in range(size)]
    found = dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {k: text if k == 0 else text.split("\n")[1] for k, text in rows}


def test_recurring_lines_that_begin_with_a_variable_field(spark):
    said = "commented on this post in our weekly newsletter"
    rows = [(k, f"first{chr(97 + k % 26)} last{chr(97 + k // 26)} {said}\nown {chr(97 + k % 26) * 3} {chr(97 + k // 26) * 3}") for k in range(500)]
    found = dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [k for k, text in found.items() if said in text] == [0]
    assert all(text.splitlines()[-1].startswith("own ") for text in found.values())


def test_usual_forms_of_licences(spark):
    known = known_licences(spark)
    text = lambda name: (Path(licence_scan.__file__).parent / "licences" / f"{name}.txt").read_text(encoding="utf-8")
    terms = lambda name, start: text(name)[text(name).index(start):]
    mit, bsd = terms("MIT", "Permission is"), terms("BSD-3-Clause", "Redistribution and")
    rows = [("bsd", f"Copyright (c) 2019, A. Person\nAll rights reserved.\n\n{bsd}"), ("heading", f"The MIT License (MIT)\n\nCopyright (c) 2019 A. Person\n\n{mit}"),
            ("holders", f"MIT License\n\nCopyright (c) 2019 A. Person, B. Person\nand the other authors\n\n{mit}"),
            ("sentence", "This file is licensed under the MIT License."), ("more", "Unless noted, it is released under the Apache License, Version 2.0, see the file."),
            ("none", "He was released under the bridge.\nCopyright 2019 A. Person\nA line of the text\n\nThe end"),
            ("header", 'Copyright 2019 A. Person\nLicensed under the Apache License, Version 2.0 (the "License");\n\nmore')]
    found = {r[0]: (r[1], r[2]) for r in find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()}
    assert found == {"bsd": ("BSD-3-Clause", []), "heading": ("MIT", []), "holders": ("MIT", []), "sentence": (None, ["MIT"]),
                     "more": (None, ["Apache-2.0"]), "none": (None, []), "header": (None, ["Apache-2.0"])}


def test_licences(spark):
    known = known_licences(spark)
    text = {r["licence_id"]: r["text"] for r in known.where("length(text) > 500").collect()}["MIT"]
    rows = [(1, text.upper()), (2, "Copyright (c) 2020 A. Person\n" + text.replace(". ", ".\n * ").replace("sublicense", "sub-licence")), (3, text[:-30]),
            (4, "Some text.\nReleased under the MIT Licence."), (5, None), (6, ""), (7, "Copyright 2020 A. Person"), (None, "licensed under CC BY 4.0")]
    found = {r[0]: (r[1], r[2]) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert found == {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, ["MIT"]), 5: (None, []), 6: (None, []), 7: (None, []),
                     None: ("CC-BY-4.0", ["CC-BY-4.0"])}


def test_long_licences(spark):
    folder = Path(licence_scan.__file__).parent / "licences"
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    texts = {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in names}
    wrapped = lambda text: "\n\n".join(p if re.search(r"Copyright [\[(]", p) else textwrap.fill(p, 50, break_long_words=False) for p in text.split("\n\n"))
    rows = [(name, wrapped(text).upper()) for name, text in texts.items()]
    # Invented owner and an invented source file.
    rows += [("filled in", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
             ("terms only", texts["GPL-3.0"].split("END OF TERMS")[0]), ("cut", texts["GPL-3.0"][:9000]),
             ("header", '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file')]
    found = {r[0]: (r[1], r[2]) for r in find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()}
    assert {name: found[name][0] for name in names} == {name: name for name in names}
    assert (found["filled in"][0], found["terms only"][0], found["cut"][0]) == ("Apache-2.0", "GPL-3.0", None)
    assert found["header"] == (None, ["Apache-2.0"])
