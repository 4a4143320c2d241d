import pytest

from commentflow.llm.licence_notices import NOTICES
from commentflow.llm.licences import MIN_COSINE, NoticeIndex, assign_licences, read_notices, recognise_notices

GNU_HEADER = """
# This {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2}General Public License as published by
# the Free Software Foundation{3} either version {4} of the License, or
# (at your option) any later version.
"""


def test_own_notices_and_inheritance(spark):
    """File contents are made up for the test."""
    files = [
        ("LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("a/b/COPYING.txt", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        ("a/x.py", "code"), ("a/b/y.py", "code"), ("a/b/c/d/z.py", None), ("a/bc/q.py", ""),
        ("a/b/own.py", "text\n" * 5000 + "Licensed under the Apache License, Version 2.0."),
        ("top.py", "I lost my driving license near the mill last week"), (None, "x"),
    ]
    rows = {r["path"]: (r["licence"], r["origin"]) for r in assign_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {
        "LICENSE": ("MIT", "own"), "a/b/COPYING.txt": ("GPL-3.0", "own"), "a/x.py": ("MIT", ""), "a/b/y.py": ("GPL-3.0", "a/b"),
        "a/b/c/d/z.py": ("GPL-3.0", "a/b"), "a/bc/q.py": ("MIT", ""), "a/b/own.py": ("Apache-2.0", "own"), "top.py": ("MIT", ""), None: (None, None),
    }
    assert assign_licences(spark.createDataFrame([], "path string, text string")).count() == 0


@pytest.mark.parametrize(("text", "licence"), [
    (GNU_HEADER.format("program", ";", "", ";", "2"), "GPL-2.0"),
    (GNU_HEADER.format("program", ":", "", ",", "3"), "GPL-3.0"),
    (GNU_HEADER.format("library", ";", "Lesser ", ";", "2.1"), "LGPL-2.1"),
    (GNU_HEADER.format("program", ":", "Affero ", ",", "3"), "AGPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n" + "Everyone may copy this text. " * 500 + "See also the GNU Lesser General Public License, version 3.", "GPL-2.0"),
    ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("This work is licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "CC-BY-NC-SA-3.0"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    (" * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", "MPL-2.0"),
    ("Licensed under the Apache License, Version 7.0.", None),
    ("The public may license a program for version 2 of the show.", None),
])
def test_near_relatives(text, licence):
    """Made-up files with the usual wording of each notice."""
    cosine, found = NoticeIndex(NOTICES).best(text)
    assert (found if cosine >= MIN_COSINE else None) == licence


def test_notices_from_a_table(spark):
    table = spark.createDataFrame([("House-1.0", "House rules, version 1.0, apply"), (None, "x y")], "licence string, text string")
    files = spark.createDataFrame([("a", "Note: the house rules version 1 apply here."), ("b", "MIT License")], "path string, text string")
    assert {r["path"]: r["notice"] for r in recognise_notices(files, read_notices(table)).collect()} == {"a": "House-1.0", "b": None}


def test_a_notice_is_found_behind_many_near_misses():
    """A made-up notice in another word order, after notices of another version in the usual order."""
    index = NoticeIndex({"House-1.0": ["House rules version 1.0 apply here"]})
    others = "House rules version 3.0 apply here. " * 5
    assert index.best(others) == (0.0, "")
    assert index.best(others + "House rules apply here, version 1.0.") == (1.0, "House-1.0")
