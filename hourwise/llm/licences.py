"""Licence scans by canonical digests.

A text is brought to a canonical form: lower case, no punctuation, no
copyright lines, no list marks, one spelling of words that licences spell
differently.  A whole text also loses the licence's title at its head and the
holder's name where licences insert it.  The digest of the whole text, and of
each of its lines, is then looked up among digests of known licences and
licence notices.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.session import ship_code_by_value, table_path

# Notices that stand for a whole licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with',
    ],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
}

# Full licence texts, by SPDX identifier.
TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}

# Digests of the canonical form of further full texts, with the variants in which they are commonly handed on
# (without the appendix, with another address of the publisher).
DIGESTS = {
    "Apache-2.0": [
        "8ec3a99146ebd8912535bc13dab0a73705ac57797c22257227bdc7df05b2b80b",
        "f916cf645c53b9f0ed9452a75206ae7cfdee924d822d13c6aff79594a90e09d5",
        "43cd2e07b279d8eba69be884942138888693ae30f10dbf3bb6b1960e1100b67a",
        "44b2d34d33c3bb22eb8ca596f4137f766865265612d8523625b97446883c1489",
    ],
    "BSD-2-Clause": [
        "fd0ad3b700184692cbb784accb0a0c07da669851b06353d096636a566134b3ee",
    ],
    "BSD-3-Clause": [
        "ecbbd256e0edb8763eddfc759f23a52c38cbf8e80b3066c345afe217c34a6f14",
        "f680d3b0957a4d876031790d16e8a2e491cc654521b6ab77bf0661faffcf904c",
        "82438cfa43e8c31cc24669e87b69a37de2278350418eea0332ef62d67198e38c",
        "6ca5ceb8c7578e7f4ae7e1b2b39aa6f2663b581ae62770d567d3756983012dd7",
        "c695d557923a7c5c0c5c5fb2a900df219d0bb6a0efb63086a06ba92c3dd2c766",
    ],
    "ISC": [
        "7c344763b614db1e22613c21138c9f9113395565d62279acd9aed2942d1b3b6d",
        "b14a49e376a7c15decaf595e2c1fcf6ba5ffca82f6da776b1fc87426ab89a03b",
        "95292ff4c1847d3ed90bee5053b584bc987646a51ab6eeb00eb7e4f55415bd06",
        "82def1f20e50700d40b3098b99612b6b82e644e1076e77e773d45feb5f8d786f",
    ],
    "0BSD": [
        "342fe583c6ef0310b5ba2e1153a21da3dc23009bbb54543a4995a545654c470f",
    ],
    "Zlib": [
        "9ddc78a5797b5008d488969fd959f4281a97821e07ddc5d19ca9c163fdbeeb73",
    ],
    "Unlicense": [
        "8fde3c11aec6ded4f889c924240dd03f35259bde7ffe3722a320e3f190f31643",
    ],
    "BSL-1.0": [
        "1146340623cdd3df903a9c493ea0e688d6ed49d938cb3714dd2440e7f98d069e",
    ],
    "BlueOak-1.0.0": [
        "9d112ef603d3207d4e033c8a2a46961291832b2ee49b6047ca349781c7898a95",
    ],
    "CC0-1.0": [
        "51c4bf27767d074bdefc84db7420b4c55e27827dac6d8de3ef0d37b2042fb6fa",
    ],
    "Artistic-1.0-Perl": [
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ],
    "MPL-1.1": [
        "74b4254d52f563de8bf26ac55517809f3c6e15a87af7eee99c66f98e3bc66c4d",
    ],
    "MPL-2.0": [
        "6f716d5e7863698a3f47595302c751a10779321e06dbeac18bc1ebd9dc0581f0",
    ],
    "GPL-1.0-only": [
        "b3908754c41348bca45f9273c4c7f173a9856f8d11d8a8220ffcff83ba6d296d",
    ],
    "GPL-2.0-only": [
        "f3e20d0d5562de492fc0e0aa08a81142ae6b4f47ed27f48becf1897037258d68",
        "59567936aa29e3e1581e6667cf3c9146eea854312236a77e6a660abbc258a0d0",
        "546c0efcedd1e300f2c08f72000bc3070497b9ad409f6e06a0b178dc2c08d15d",
    ],
    "GPL-3.0-only": [
        "fed4241aa4a095db62c00d728f8cb62a59bba59ca924dcaade64b714daf9c536",
        "2ec132aa564134a4b11ad9215f5e50187ac37d2847130d81d73313d9c2b3c661",
    ],
    "LGPL-2.0-only": [
        "673fabf12e0a0a178a38dcf8e5b3c217e7794793c74d71b2a3e9734845c15fca",
        "e98ddaa90c8eb2bb68f0b0eec9e3350535ff84107f663f9d2ffacbfdb82e44ba",
    ],
    "LGPL-2.1-only": [
        "2004a1e3bc8d4a290087156649dd6b8864ab90a121d96d75ad8a9f13c9fb9dbe",
        "1c544b26bd728fd31172ad4f865efc952becfbaf8ac33d63a96e4db2599e6562",
    ],
    "LGPL-3.0-only": [
        "599e236ddcb69302837061770c9ad5f7b2e9908bdde58f1d38401c54304f7934",
    ],
    "GFDL-1.2-only": [
        "7bd3a9b625b0b9c72d575e34948a31aa1d9a92600e54323c0abd84a9844ce82d",
    ],
    "GFDL-1.3-only": [
        "3e03599855be6f5154c1bba1c4189768a3518f5863527559438fa78fa2262af5",
    ],
}

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "favour": "favor", "honour": "honor",
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized",
    "recognised": "recognized", "whilst": "while", "wilful": "willful", "fulfil": "fulfill", "percent": "per cent",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
}
# A copyright line names a year, a holder or a place for them right after the word or sign; "the above copyright
# notice" is no such line.
_COPYRIGHT = re.compile(
    r"^[^\w(©\n]*(?:(?:portions )?copyright\b[\s:]*(?:©|\(c\)|\d{4}|by\b|[\[{<])|©|\(c\)\s*\d{4}).*$"
    r"|^[^\w\n]*all rights reserved[^\w\n]*$", re.M
)
_LIST_MARK = re.compile(r"^[^\S\n]*(?:\(?(?:\d{1,2}|[a-z])[.)]|[*•-])[^\S\n]+", re.M)
_BREAKS = re.compile(r"[^\w\n]+|_+")
_SPELLED = re.compile(r"\b(?:" + "|".join(sorted(SPELLINGS, key=len, reverse=True)) + r")\b")
# Whole lines at the head of a text that only name the licence, its version, date and address, or the holder.
_BSD = r"(?:(?:new|modified|revised|simplified|original|[234] clause|or) )*bsd(?: (?:new|revised|simplified|[234] clause|or))*"
_TITLE = re.compile(
    rf"(?:(?:the )?(?:mit|expat|isc|{_BSD}|apache|zlib|boost software|mozilla public|gnu (?:(?:lesser|library|affero) )?general public)"
    r" license(?: mit| expat| isc| bsd)?(?:[ \n]v(?:ersion )?\d[\d ]*)?(?:[ \n](?:\d+ )?[a-z]+ \d+(?:th)?(?: \d{4})?)?"
    r"(?:[ \n]http www apache org licenses(?: license 2 0)?)?\n|copyright(?: \w+){1,12}\n|http www apache org licenses(?: license 2 0)?\n)+"
)
# Where licences insert the name of a holder.
_HOLDER = re.compile(
    r"\b(neither the names? of|software is provided by|in no event shall|in no event will)\b.{1,200}?"
    r"\b(nor the names? of|as is|be liable|may be used)\b"
)


def canonical_lines(text: str) -> list[str]:
    """Canonical form of each line that has words left."""
    plain = _BREAKS.sub(" ", _LIST_MARK.sub("", _COPYRIGHT.sub("", text.lower())))
    return [x for x in map(str.strip, _SPELLED.sub(lambda m: SPELLINGS[m[0]], plain).split("\n")) if x]


def canonical_text(lines: list[str]) -> str:
    """Canonical form of a whole text from that of its lines."""
    text = "\n".join(lines)
    title = _TITLE.match(text)
    return _HOLDER.sub(r"\1 \2", text[title.end() if title else 0:].replace("\n", " "))


def digest(canonical: str) -> str:
    return hashlib.sha256(canonical.encode()).hexdigest()


def known_licences(
    texts: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None
) -> list[tuple[str, str, bool]]:
    """Digest, licence and whether it is a full text, of the built-in licences or of the given ones."""
    full = {(digest(canonical_text(canonical_lines(t))), k, True) for k, t in (TEXTS if texts is None else texts).items()}
    if texts is None:
        full |= {(d, k, True) for k, ds in DIGESTS.items() for d in ds}
    short = {(digest(x), k, False) for k, ts in (NOTICES if notices is None else notices).items() for t in ts for x in canonical_lines(t)}
    return sorted(full | short)


def scan_licences(
    docs: DataFrame, known: list[tuple[str, str, bool]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licences that each document's whole text or one of its lines equals.

    Returns a row per input row: id, text_digest (of the canonical text; null
    without words), licence (of the whole text, else null), notices (sorted
    distinct licences named by whole lines, maybe none).  Null and empty texts
    have neither.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    table = spark.createDataFrame(known_licences() if known is None else known, "digest string, name string, is_text boolean")

    @F.pandas_udf("text_digest string, line_digests array<string>")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                lines = canonical_lines(text or "")
                whole = canonical_text(lines)
                rows.append((digest(whole) if whole else None, sorted(set(map(digest, lines)))))
            yield pd.DataFrame(rows, columns=["text_digest", "line_digests"])

    read = docs.select(F.col(id_col).alias("id"), digests.asNondeterministic()(text_col).alias("d"))
    entries = table.groupBy("digest").agg(F.min("name").alias("name"))
    # The known digests are a short list made here, so they go to every task; the texts are not shuffled.
    whole = F.broadcast(entries.toDF("text_digest", "licence"))
    names = table.groupBy(F.lit(1).alias("one")).agg(F.map_from_entries(F.collect_set(F.struct("digest", "name"))).alias("names"))
    noticed = F.broadcast(names)
    found = read.select("id", "d.*", F.lit(1).alias("one")).join(whole, "text_digest", "left").join(noticed, "one", "left")
    hits = F.filter(F.transform("line_digests", lambda x: F.try_element_at(F.col("names"), x)), lambda x: x.isNotNull())
    return found.select("id", "text_digest", "licence", F.array_sort(F.array_distinct(hits)).alias("notices"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences and licence notices of every document."""
    found = scan_licences(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumnRenamed("id", "doc_id")
