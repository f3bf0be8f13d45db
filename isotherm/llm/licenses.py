"""Recognises software and content licenses by their sentences.

A text is cut into sentences, and once more into lines for notices that stand
alone. Each is normalised (lower case, letters and digits only) and looked up
among known license sentences. The identifiers found, in order, are matched
against rules: a license is present where its rule's identifiers follow each
other. Sentences that belong to no license may stand between them.

Everything is column expressions in one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.sources.tables import table_path

# Known sentences by identifier, as their licenses word them.
SENTENCES = {
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0",
                        'Licensed under the Apache License, Version 2.0 (the "License")',
                        "This project is licensed under the Apache License, Version 2.0"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "apache-as-is": ['Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'],
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'],
    "mit-keep": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "gpl-3-notice": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3"],
    "gpl-2-notice": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2"],
    "gpl-3-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl-no-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "cc-by-nc-4-notice": ["Licensed under CC BY-NC 4.0"],
    "cc-by-4-notice": ["Licensed under CC BY 4.0"],
    "cc-by-sa-4-notice": ["Licensed under CC BY-SA 4.0"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "bsd-as-is": ['THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED'],
}

# Licenses in reporting order, each with identifier sequences that establish it.
RULES = [
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("GPL-3.0-or-later", ["gpl-3-later", "gpl-no-warranty"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-2.0-only", ["gpl-2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
]

# Every known sentence holds one of these words, so other texts are not cut.
HINT = r"(?i)licen[sc]e|permission|redistribution|warrant|copyright"


def normalised(text: str) -> str:
    """The form in which sentences are looked up."""
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _identifiers(pieces: Column) -> Column:
    """The identifiers of known sentences among ``pieces``, in order."""
    known = F.create_map(*[F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (normalised(form), name)])
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    return F.filter(F.transform(pieces, lambda s: known[plain(s)]), lambda x: x.isNotNull())


def find_licenses(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with ``sentence_ids`` (identifiers in text order) and
    ``licenses`` (in rule order, each once).

    NULL texts and texts without known sentences have empty lists. Input columns
    with those names are replaced.
    """
    text, none = F.col(text_column), F.array().cast("array<string>")
    hinted = text.rlike(HINT)
    # A sentence ends at punctuation before white space, at a colon that ends a
    # line, or at an empty line.
    sentences = F.when(hinted, _identifiers(F.split(text, r"(?<=[.!?;])\s+|(?<=:)\s*\n|\n\s*\n"))).otherwise(none)
    lines = F.when(hinted, _identifiers(F.split(text, r"\n"))).otherwise(none)
    kept = [c for c in documents.columns if c not in ("sentence_ids", "licenses")]
    found = documents.select(*kept, F.coalesce(sentences, none).alias("sentence_ids"), F.coalesce(lines, none).alias("_lines"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("," + ",".join(ids) + ",").alias("ids")) for name, ids in RULES])
    runs = [F.concat(F.lit(","), F.array_join(c, ","), F.lit(",")) for c in ("sentence_ids", "_lines")]
    matched = F.filter(rules, lambda r: F.contains(runs[0], r["ids"]) | F.contains(runs[1], r["ids"]))
    names = F.when((F.size("sentence_ids") > 0) | (F.size("_lines") > 0), F.array_distinct(F.transform(matched, lambda r: r["name"]))).otherwise(none)
    ids = F.when(F.size("_lines") > F.size("sentence_ids"), F.col("_lines")).otherwise(F.col("sentence_ids"))
    return found.select(*kept, ids.alias("sentence_ids"), names.alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named or quoted in each document."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return find_licenses(documents).select("doc_id", "licenses", "sentence_ids")
