"""Finding licence statements with a positional index of their rarest words, in built-in functions only.

One pass over the texts stores each document's licence words, from which the documents that hold each
word are counted. The index then maps the words of highest inverse document frequency (IDF) to their
places in the templates. Each such word in a document proposes where a template starts; the template's
other words are checked at their relative positions, and its key phrases must be there. The documents
are never shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.licence_templates import TEMPLATES, Template
from tierline.llm.tables import optimizer_barrier, store
from tierline.llm.words import ascii_lower

# The separators are listed one by one, since Java looks such a class up in a table but tries ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# A word of a text whose A-Z are in lower case: a-z, digits and everything beyond ASCII.
WORD = f"[^{_SEPARATORS}]+"
# A mention shows that a licence is spoken of, but not that it applies.
MENTION_SCORE = 0.5

# Holds the place of a word that is in no template. It is a separator, so it equals no word.
_PLACEHOLDER_WORD = "-"
# A template and its start are packed into one number, which is quick to make distinct. Starts can be negative.
_PLACEMENT_RADIX = 2**33
_START_OFFSET = _PLACEMENT_RADIX // 2
_TEMPLATES_DDL = (
    "array<struct<label: string, is_mention: boolean, slack: int,"
    " words: array<struct<word: string, place: int, weight: double>>,"
    " phrases: array<struct<text: string, place: int, length: int>>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``matches``, their sorted ``labels`` and ``score``.

    A match has a ``label``, the word at which it would ``start`` (from 0), ``is_mention``, and its
    ``similarity``: the IDF-weighted share of the template's words that stand within ``slack`` words
    of their places. ``score`` is that of the best notice, 0.5 for mentions only, and otherwise 0.

    Whole texts are scanned, however long. A null text is empty. Each row is judged on its own, so
    null ids and repeated rows get results like any other. An empty table gives no rows, and other
    columns are ignored.
    """
    outlines = store(_build_outlines(docs, templates))
    idf = _inverse_document_frequencies(outlines, templates)
    described = [_serialize_template(template, idf, slack) for template in templates]
    catalogue = _typed_literal(described, _TEMPLATES_DDL)

    def template_of(placement: Column) -> Column:
        return F.get(catalogue, F.floor(placement / _PLACEMENT_RADIX).cast("int"))

    def is_first_alignment(match: Column, position: Column) -> Column:
        """A word more or less in a notice makes it fit at two starts close together."""
        previous = F.get("verified", position - 1)
        return previous.isNull() | (
            match.placement - previous.placement
            > 2 * template_of(match.placement).slack
        )

    placements = _candidate_placements(_rare_word_index(described, min_similarity))
    keyed = F.filter(
        placements,
        lambda placement: _has_key_phrases(
            template_of(placement), _placement_start(placement)
        ),
    )
    measured = F.transform(
        keyed, lambda placement: _match_template(template_of(placement), placement)
    )
    similar = F.filter(measured, lambda match: match.similarity >= min_similarity)
    verified = outlines.withColumn("words", F.split("outline", " ")).withColumn(
        "verified", optimizer_barrier(similar)
    )
    scores = F.transform(
        "matches",
        lambda match: F.when(match.is_mention, MENTION_SCORE).otherwise(
            match.similarity
        ),
    )
    matches = F.transform(
        F.filter("verified", is_first_alignment),
        lambda match: match.dropFields("placement"),
    )
    return verified.select("doc_id", "n_words", matches.alias("matches")).select(
        "*",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def _typed_literal(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _words(wording: str) -> list[str]:
    return re.findall(WORD, wording.encode().lower().decode())


def _tokenize(text: Column) -> Column:
    # For a text that is all ASCII, plain lower case is the same and much quicker.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        ascii_lower(text)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for template in templates for word in _words(template.wording)})


def _key_phrases(template: Template) -> list[tuple[int, list[str]]]:
    """The place and the words of each phrase that a match must have."""
    wording = f"[{template.wording}]" if template.is_mention else template.wording
    return [
        (len(_words(wording[: key.start()])), _words(key[0]))
        for key in re.finditer(r"\[.*?\]", wording)
    ]


def _build_outlines(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """All that the scan needs of each text: ``n_words``, its distinct ``licence_words`` and its ``outline``.

    The outline is the text's words with a placeholder for all but the licence words. It is empty
    unless the text has every word of some template's key phrases, since nothing can match otherwise.
    """
    vocabulary = _vocabulary(templates)
    key_words = [
        [word for _, key in _key_phrases(template) for word in key]
        for template in templates
    ]
    may_match = F.exists(
        _typed_literal(key_words, "array<array<string>>"),
        lambda needed: F.forall(
            needed, lambda word: F.array_contains("licence_words", word)
        ),
    )
    outline = F.array_join(
        F.transform("words", lambda word: F.when(word.isin(vocabulary), word)),
        " ",
        _PLACEHOLDER_WORD,
    )
    return (
        docs.select(
            "doc_id",
            optimizer_barrier(_tokenize(F.coalesce("text", F.lit("")))).alias("words"),
        )
        .withColumn(
            "licence_words",
            F.array_intersect("words", _typed_literal(vocabulary, "array<string>")),
        )
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "licence_words",
            F.when(may_match, outline).otherwise("").alias("outline"),
        )
    )


def _inverse_document_frequencies(
    outlines: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Of each licence word, over all documents. The result has no more entries than the templates have words."""
    # Every document also counts for the empty word, which gives their number.
    present = F.array_append("licence_words", "")
    counts = dict(
        outlines.select(F.explode(present).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p((counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in _vocabulary(templates)
    }


def _serialize_template(
    template: Template, idf: Mapping[str, float], slack: int
) -> dict:
    words = _words(template.wording)
    if not words:
        raise ValueError(f"The template of {template.label} has no words")
    total = sum(idf[word] for word in words)
    phrases = _key_phrases(template)
    return {
        "label": template.label,
        "is_mention": template.is_mention,
        "slack": 0 if template.is_mention else slack,
        "words": [
            {"word": word, "place": place, "weight": idf[word] / total}
            for place, word in enumerate(words)
        ],
        "phrases": [
            {"text": f" {' '.join(key)} ", "place": place, "length": len(key)}
            for place, key in phrases
        ],
    }


def _rare_word_index(
    templates: Sequence[dict], min_similarity: float
) -> dict[str, list[int]]:
    """The postings of each template's rarest words: just so many that no match can lack them all."""
    index = defaultdict(list)
    for number, template in enumerate(templates):
        dispensable = 0 if template["is_mention"] else 1 - min_similarity
        for posting in sorted(
            template["words"], key=lambda posting: -posting["weight"]
        ):
            index[posting["word"]].append(
                number * _PLACEMENT_RADIX + _START_OFFSET - posting["place"]
            )
            dispensable -= posting["weight"]
            if dispensable < -1e-6:
                break
    return index


def _candidate_placements(index: Mapping[str, list[int]]) -> Column:
    """The distinct templates and starts that the document's rare words propose, in ascending order."""
    postings = _typed_literal(index, "map<string, array<long>>")

    def proposals(word: Column, place: Column) -> Column:
        return F.when(
            word.isin(list(index)),
            F.transform(F.element_at(postings, word), lambda entry: entry + place),
        )

    return F.sort_array(
        F.array_distinct(F.flatten(F.array_compact(F.transform("words", proposals))))
    )


def _placement_start(placement: Column) -> Column:
    return (placement % _PLACEMENT_RADIX - _START_OFFSET).cast("int")


def _words_near(
    template: Column, start: Column
) -> Callable[[Column, Column | int], Column]:
    """The document's words where some of the template's should stand, with the slack on both sides."""

    def near(place: Column, length: Column | int) -> Column:
        places = F.sequence(
            start + place - template.slack, start + place + length - 1 + template.slack
        )
        return F.array_compact(F.transform(places, lambda there: F.get("words", there)))

    return near


def _has_key_phrases(template: Column, start: Column) -> Column:
    near = _words_near(template, start)
    edge = F.lit("")
    return F.forall(
        template.phrases,
        lambda key: F.concat_ws(" ", edge, near(key.place, key.length), edge).contains(
            key.text
        ),
    )


def _match_template(template: Column, placement: Column) -> Column:
    near = _words_near(template, _placement_start(placement))
    in_place = F.filter(
        template.words,
        lambda posting: F.array_contains(near(posting.place, 1), posting.word),
    )
    similarity = F.aggregate(
        in_place, F.lit(0.0), lambda total, posting: total + posting.weight
    )
    return F.struct(
        template.label.alias("label"),
        F.greatest(_placement_start(placement), F.lit(0)).cast("long").alias("start"),
        template.is_mention.alias("is_mention"),
        F.round(similarity, 6).alias("similarity"),
        placement.alias("placement"),
    )
