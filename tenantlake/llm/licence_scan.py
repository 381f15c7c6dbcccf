"""Licence texts and notices in documents, by canonical digest.

Two texts that differ only in case, punctuation, line breaks, copyright lines or
spelling are the same licence. Each text is brought to one canonical form, and
its digest is joined with those of known texts. Whole documents are looked up as
licences, with and without their heading, and each of their lines as a notice that
names one, alone or within a sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.sources.tables import read_table

#: Spellings that make no difference, with the one that stands for both.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact", "authoris": "authoriz",
    "behaviour": "behavior", "cancell": "cancel", "catalogue": "catalog", "centre": "center",
    "copyright holder": "copyright owner", "customis": "customiz", "defence": "defense", "favour": "favor",
    "fulfilment": "fulfillment", "https": "http", "initialis": "initializ", "judgement": "judgment", "labour": "labor",
    "licence": "license", "merchantibility": "merchantability", "non commercial": "noncommercial",
    "non infringement": "noninfringement", "organis": "organiz", "per cent": "percent", "practise": "practice",
    "programme": "program", "recognis": "recogniz", "sub license": "sublicense", "utilis": "utiliz",
    "whilst": "while", "wilful": "willful",
}
#: Ways to say that a work is under a licence.
PHRASES = ("licensed under", "released under", "distributed under", "available under", "this work is licensed under",
           "this project is licensed under", "this software is licensed under", "this software is released under")
#: Names of licences in notices.
NAMES = {
    "Apache-2.0": ("the apache license version 2 0", "the apache license 2 0", "apache 2 0", "apache license 2 0",
                   "the apache license version 2 0 the license"),
    "MIT": ("the mit license", "mit", "mit license", "the terms of the mit license"),
    "GPL-2.0": ("the gnu general public license version 2", "the gnu gpl version 2", "gpl 2 0", "the gpl v2", "gplv2"),
    "GPL-3.0": ("the gnu general public license version 3", "the gnu gpl version 3", "gpl 3 0", "the gpl v3", "gplv3"),
    "LGPL-3.0": ("the gnu lesser general public license version 3", "lgpl 3 0", "the lgpl v3", "lgplv3"),
    "AGPL-3.0": ("the gnu affero general public license version 3", "agpl 3 0", "the agpl v3", "agplv3"),
    "MPL-2.0": ("the mozilla public license version 2 0", "the mozilla public license 2 0", "mpl 2 0"),
    "BSD-2-Clause": ("the bsd 2 clause license", "bsd 2 clause"),
    "BSD-3-Clause": ("the bsd 3 clause license", "bsd 3 clause"),
    **{f"CC-{'-'.join(terms).upper()}-4.0": (f"cc {' '.join(terms)} 4 0", f"a cc {' '.join(terms)} 4 0 license")
       for terms in (("by",), ("by", "sa"), ("by", "nd"), ("by", "nc"), ("by", "nc", "sa"), ("by", "nc", "nd"))},
}
# A copyright line, with up to two lines that go on with its holders before a blank one.
_COPYRIGHT = (r"(?m)^[^\\p{L}\\p{N}\\n(©]*(?:copyright\\s*(?:\\(c\\)|©|[0-9:<{\\[]|by\\b)|\\(c\\)\\s*[0-9<]|©)[^\\n]*"
              r"(?:(?:\\n(?![^\\n]*(?:licen|permi|redistribut|http))[^\\n]{0,80}[^\\s]){1,2}(?=[ \\t\\r]*\\n[ \\t\\r]*\\n))?$")
# What a sentence says a work is under: the words that may be a licence's name.
_SAID = "(?:licensed|released|distributed|available) under((?: [^ ]+){2,10})"

#: Where the Free Software Foundation can be reached, as its licences have said over the years.
ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>", "")
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
_END = "END OF TERMS AND CONDITIONS"


def _respelled(text: str, spellings: Iterable[str]) -> str:
    """SQL for a text in which the usual spelling stands for each of these."""
    for other in spellings:
        text = f"replace({text}, '{other}', '{SPELLINGS[other]}')"
    return text


def canonical_lines(text: str = "text") -> str:
    """SQL for the lines of a text in canonical form, without the empty ones."""
    form = f"regexp_replace(regexp_replace(lower({text}), '{_COPYRIGHT}', ''), '[^\\\\p{{L}}\\\\p{{N}}\\\\n]+', ' ')"
    return f"array_remove(array_remove(transform(split({_respelled(form, SPELLINGS)}, '\\n'), l -> trim(l)), ''), 'all rights reserved')"


def _editions(text: str) -> set[str]:
    """The forms in which a licence is handed on: with or without what stands
    before and after its terms, and with any address of its publisher."""
    forms = {text, max(re.split(r"\n=+\n", text), key=len)}
    for form in list(forms):
        terms, end, _ = form.partition(_END)
        forms |= {terms, terms + end}
    return forms | {_ADDRESS.sub(address, form) for form in forms for address in ADDRESSES}


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence_id, text`` of the licences and notices that come with the library.
    A file is named after its licence; what follows an underscore tells editions apart."""
    texts = [(p.stem.partition("_")[0], form) for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))
             for form in sorted(_editions(p.read_text(encoding="utf-8").strip()))]
    # Texts are often given without the heading that names the licence.
    texts += [(name, text.split("\n", 1)[1]) for name, text in texts if len(text.split("\n", 1)[0].split()) < 5]
    texts += [(name, f"{phrase} {said}") for name, names in NAMES.items() for said in names for phrase in PHRASES]
    return spark.createDataFrame(texts, "licence_id string, text string")


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The licence that each document is, and those that its lines name.

    ``known`` has ``licence_id, text``; texts of one canonical form must be of one
    licence, or the first in order is taken. Takes ``doc_id, text``; other columns
    are ignored. Returns ``doc_id, licence_id`` (the whole text is this licence,
    else null), ``notices`` (licences named within single lines, in order). A null or
    empty text is no licence. Rows that share a ``doc_id`` return once each with
    what was found in all of them.
    """
    # A spelling of two words may stand across a line break.
    split_words = [other for other in SPELLINGS if " " in other]
    digest = lambda lines: f"if(size({lines}) = 0, null, sha2({_respelled(f"array_join({lines}, ' ')", split_words)}, 256))"
    licences = (known.select("licence_id", F.expr(f"element_at(transform(array({canonical_lines()}), ls -> {digest('ls')}), 1)").alias("digest"))
                .where("digest is not null").groupBy("digest").agg(F.min("licence_id").alias("licence_id")))
    # A heading that names the licence may stand before its text.
    headed = "contains(get(ls, 0), 'license') and length(get(ls, 0)) < 80"
    named = (f"flatten(transform(filter(ls, l -> contains(l, ' under ')), l -> flatten(transform(regexp_extract_all(l, '{_SAID}', 1), "
             "s -> transform(sequence(2, size(split(trim(s), ' '))), n -> struct(false as whole, "
             "sha2(concat('licensed under ', array_join(slice(split(trim(s), ' '), 1, n), ' ')), 256) as digest))))))")
    units = (f"element_at(transform(array({canonical_lines()}), ls -> concat(array(struct(true as whole, {digest('ls')} as digest)), "
             f"if({headed}, array(struct(true as whole, {digest('slice(ls, 2, size(ls))')} as digest)), array()), {named}, "
             "transform(array_distinct(ls), l -> struct(false as whole, sha2(l, 256) as digest)))), 1)")
    found = (documents.where("text is not null").select(F.col("doc_id").alias("found_id"), F.explode(F.expr(units)).alias("unit"))
             .select("found_id", "unit.*").join(licences, "digest")
             .groupBy("found_id").agg(F.min(F.when(F.col("whole"), F.col("licence_id"))).alias("licence_id"),
                                      F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence_id")))).alias("notices")))
    return (documents.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "licence_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the licence that it is and those that it names."""
    return find_licences(read_table(spark, base_dir, "documents"), known_licences(spark))
