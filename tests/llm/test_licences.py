from ledgerline.llm import licences

SCHEMA = "path string, text string, folder int"


def scan(spark, rows):
    got = licences.file_licences(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    return {r.path: (r.stated, r.inherited, r.origin, r.licences) for r in got}


def test_statements_and_inheritance(spark):
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file\ncode'
    got = scan(spark, [
        ("LICENSE", "The MIT License (MIT)\n\nCopyright (c) Someone"),
        ("a/COPYING.txt", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
        ("a/b/c/deep.py", "x = 1"), ("a/b/head.py", header), ("b/x.py", "long prose. " * 9000 + "Licensed under CC BY-NC 4.0. More."),
        ("top.py", None), ("ab/license.md", "We sell a fishing license to anyone who asks"), ("ab/x", ""),
    ])
    assert got["a/b/c/deep.py"] == ([], ["GPL-3.0"], "a", ["GPL-3.0"])
    assert got["a/b/head.py"] == (["Apache-2.0"], ["GPL-3.0"], "a", ["Apache-2.0"])
    assert got["b/x.py"] == (["CC-BY-NC-4.0"], ["MIT"], "", ["CC-BY-NC-4.0"])
    assert got["top.py"] == ([], ["MIT"], "", ["MIT"])
    assert got["ab/x"] == ([], ["MIT"], "", ["MIT"])


def test_every_template_finds_itself(spark):
    rows = [(f"{name}/{i}", f"Some words first. {s}.") for name, some in licences.TEMPLATES.items() for i, s in enumerate(some)]
    for path, (stated, *_) in scan(spark, rows).items():
        assert stated == [path.split("/")[0]]


def test_whole_licence_files_speak_for_their_folders(spark):
    texts = {f"{name}/{i}": text for name, some in licences.full_texts().items() for i, text in enumerate(some)}
    assert {"GPL-2.0/0", "GPL-3.0/0", "MPL-2.0/0", "MIT/0", "Public domain/0"} <= texts.keys()
    got = scan(spark, [row for folder, text in texts.items() for row in (
        (f"{folder}/LICENSE", text), (f"{folder}/src/x.py", "x = 1"))])
    for folder in texts:
        assert got[f"{folder}/LICENSE"][0] == got[f"{folder}/src/x.py"][3] == [folder.split("/")[0]]


def test_source_headers_over_several_lines(spark):
    gnu = """ * Copyright (C) 2020 Someone
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.
import os
"""
    got = scan(spark, [("two.c", f"/*\n{gnu.format(2)} */\nint x;\n"), ("three.c", f"/*\r\n{gnu.format(3)} */\nint x;\n"),
                       ("bare.c", "/*\n" + gnu.format(2).replace(" * ", "").replace(" *\n", "\n") + "*/\nint x;\n"),
                       ("m.py", mpl), ("none.c", "/*\n * Copyright (C) 2020 Someone\n */\nint x;\n" * 5000)])
    assert {path: stated for path, (stated, *_) in got.items()} == {
        "two.c": ["GPL-2.0"], "three.c": ["GPL-3.0"], "bare.c": ["GPL-2.0"], "m.py": ["MPL-2.0"], "none.c": []}


def test_odd_rows(spark):
    got = scan(spark, [(None, None), ("x", "Released under the MIT License."), ("x", None)])
    assert got["x"][0] == ["MIT"] and got[""] == ([], [], None, [])
    assert licences.file_licences(spark.createDataFrame([], SCHEMA)).count() == 0
