"""Finds the licence of every file: by its own notice, or from the nearest licence file above it.

Each line of a file, and the whole text of a licence file, is compared with licence templates by
the cosine of sparse TF-IDF vectors, if both name the same licence, variant and version. Term weights come from the templates; a term that no template
has weighs as much as the rarest one, so text around a notice lowers its similarity. Files without
a notice of their own inherit from the licence file in the nearest directory above, found by
joining directories with their ancestors.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmesh.llm.token_files import send_few_texts
from airmesh.session import materialize

SIMILARITY = 0.6

#: Standard notices by SPDX identifier, with those that name no version or that SPDX does not list as LicenseRef.
TEMPLATES = tuple(tuple(row.split("\t")) for row in pkgutil.get_data(__package__, "license_notices.tsv").decode().splitlines()[1:])
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
_TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+:-]*\)*)*)", re.IGNORECASE)

_BSD_CLAUSES = [(f"BSD-{n}-Clause", re.compile(clause, re.IGNORECASE)) for n, clause in (
    (4, r"all\W+advertising\W+materials"), (3, r"endorse\W+or\W+promote"), (2, r"binary\W+form\W+must\W+reproduce"),
    (1, r"source\W+code\W+must\W+retain"))]

#: Longer names and spellings, and the one word that stands for each.
_SPELLINGS = {"library general public": "lesser gpl", "general public": "gpl", "gplv": "gpl ", "lgpl": "lesser gpl", "agpl": "affero gpl",
              "lgplv": "lesser gpl ", "agplv": "affero gpl ", "free documentation": "gfdl", "mozilla public": "mpl", "eclipse public": "epl",
              "european union public": "eupl", "common development and distribution": "cddl", "academic free": "afl", "open font": "ofl",
              "creative commons": "cc", "cc0": "cczero", "non-commercial": "nc", "noncommercial": "nc", "share-alike": "sa", "sharealike": "sa",
              "no-derivatives": "nd", "noderivatives": "nd", "noderivs": "nd", "no-derivs": "nd"}
_SPELLING = re.compile(r"\b(?:" + "|".join(sorted(_SPELLINGS, key=len, reverse=True)) + ")")
_OR_LATER = re.compile(r"(?<=\d)\+")
_ZEROS = re.compile(r"\.0(?![\d.]*\d)")

#: Words that name a licence, each with the words that then name a variant of it.
_NAMES = {"apache": (), "mit": ("attribution",), "bsd": ("zero", "clear", "patent", "attribution"), "isc": (), "mpl": (), "epl": (), "eupl": (),
          "cddl": (), "artistic": (), "afl": (), "gfdl": (), "ofl": (), "boost": (), "zlib": (), "unlicense": (), "cczero": (),
          "gpl": ("lesser", "affero", "later"), "cc": ("nc", "sa", "nd")}


def count_terms(text: str) -> Counter:
    """Words and versions of a text, with one spelling for each name and without trailing zeros."""
    spelled = _SPELLING.sub(lambda found: _SPELLINGS[found[0]], text.lower())
    return Counter(_TERM.findall(_ZEROS.sub("", _OR_LATER.sub(" or later", spelled))))


def distinguishing_terms(terms: Counter) -> frozenset[str]:
    """The names, variants and versions of licences among some terms; nothing without a name."""
    names = terms.keys() & _NAMES.keys()
    if not names:
        return frozenset()
    versions = {term for term in terms if term[0].isdigit() and len(term.split(".")[0]) < 3}
    variants = {word for name in names for word in _NAMES[name]} & terms.keys()
    return frozenset(names | variants | versions)


class TemplateIndex:
    """TF-IDF vectors of the templates, by their distinguishing terms. A text is only compared with
    templates that have the same ones, so a similar notice of another licence never counts."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        terms = [count_terms(text) for _, text in templates]
        spread = Counter(term for own in terms for term in own)
        self.weight = {term: 1 + math.log(len(templates) / n) for term, n in spread.items()}
        self.unknown = 1 + math.log(len(templates))
        self.vectors: dict[frozenset[str], list[tuple[str, dict[str, float]]]] = {}
        for (name, _), own in zip(templates, terms):
            length = math.sqrt(sum((n * self.weight[term]) ** 2 for term, n in own.items()))
            self.vectors.setdefault(distinguishing_terms(own), []).append(
                (name, {term: n * self.weight[term] / length for term, n in own.items()}))

    def best(self, text: str) -> tuple[float, str | None]:
        """Cosine and name of the most similar template; 0 and none if no term is shared. An SPDX
        tag names its licence itself."""
        tag = _TAG.search(text)
        if tag:
            return 1.0, _OR_LATER.sub("-or-later", tag[1].rstrip(".").replace("-only", ""))
        terms = count_terms(text)
        score, name = 0.0, None
        for own, vector in self.vectors.get(distinguishing_terms(terms), ()):
            product = sum(terms[term] * self.weight[term] * weight for term, weight in vector.items() if term in terms)
            if product > score:
                score, name = product, own
        if name is None:
            return 0.0, None
        return min(1.0, score / math.sqrt(sum((n * self.weight.get(t, self.unknown)) ** 2 for t, n in terms.items()))), name

    def find(self, text: str, similarity: float) -> tuple[str | None, float | None]:
        """Licence and cosine of the line, or the whole text, most like a template; none below
        ``similarity``. BSD licences open alike, so their clauses tell which one it is."""
        lines = text.split("\n")
        score, name = max(map(self.best, [text, *lines] if len(lines) > 1 else lines), key=lambda own: own[0])
        if score < similarity:
            return None, None
        if name == "LicenseRef-BSD":
            name = next((variant for variant, clause in _BSD_CLAUSES if clause.search(text)), name)
        return name, score


def find_notices(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The columns of ``files`` but ``text``, with ``license`` and ``similarity`` of the line (or of
    the whole text) most like a template; both null below ``similarity``."""
    columns = [c for c in files.columns if c not in ("text", "license", "similarity")]

    def compare(batches):
        index = TemplateIndex()
        for batch in batches:
            found = [index.find(text or "", similarity) for text in batch.column("text").to_pylist()]
            kept = batch.select(columns)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                names=[*columns, "license", "similarity"])

    schema = T.StructType([*files.select(*columns).schema.fields, T.StructField("license", T.StringType()),
                           T.StructField("similarity", T.DoubleType())])
    send_few_texts(files.sparkSession)
    return files.select(*columns, "text").mapInArrow(compare, schema)


def scan_licenses(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For every row of ``files`` (``path, text``): its columns but ``text``, ``license``,
    ``similarity``, and ``license_path``, the licence file it inherits from (null for its own notice).

    Null and empty texts have no notice and can inherit; rows with a null path only have their
    own notice; repeated rows get equal results; two licence files of one directory are settled by
    similarity, then path. Existing columns of the added names are replaced.
    """
    return inherit_licenses(materialize(find_notices(files.drop("license_path"), similarity), "notices"))


def inherit_licenses(notices: DataFrame) -> DataFrame:
    """The result of ``scan_licenses`` from that of ``find_notices``."""
    found = notices.withColumn("license_directory", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1))
    name = F.regexp_extract("path", r"[^/]*$", 0)
    declared = (found.filter(name.rlike(_LICENCE_FILE) & F.col("license").isNotNull())
                .groupBy(F.col("license_directory").alias("above"))
                .agg(F.max_by(F.struct("license", "similarity", "path"), F.struct("similarity", "path")).alias("from")))
    parts = F.split("license_directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                            lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    inherited = (found.select("license_directory").distinct().select("license_directory", F.explode(ancestors).alias("above"))
                 .join(declared, "above").groupBy("license_directory").agg(F.max_by("from", F.length("above")).alias("from")))
    own = F.col("license").isNotNull()
    return found.join(inherited, "license_directory", "left").select(
        *[c for c in found.columns if c not in ("license", "similarity", "license_directory")],
        F.coalesce("license", "from.license").alias("license"), F.coalesce("similarity", "from.similarity").alias("similarity"),
        F.when(~own, F.col("from.path")).alias("license_path"))
