"""Detect licences in text by template matching. A template's mandatory wording must appear verbatim."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, sort_array

from marquee.llm.license_templates import CONFIDENCE_BY_KIND, TEMPLATES, Template
from marquee.llm.template_automaton import Automaton
from marquee.llm.texts import apply_text_udf, plain_words

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def _scan_texts(
    compiled: list[tuple[Template, Automaton]], texts: list[bytes]
) -> list[tuple[int, list[tuple]]]:
    mandatory_words = set().union(*(automaton.mandatory for _, automaton in compiled))
    results = []
    for words in map(plain_words, texts):
        present_words = mandatory_words.intersection(words)
        matches = [
            (
                start,
                end,
                template.label,
                template.kind,
                CONFIDENCE_BY_KIND[template.kind],
            )
            for template, automaton in compiled
            if automaton.mandatory <= present_words
            for start, end in automaton.matches(words)
        ]
        results.append((len(words), sorted(matches)))
    return results


def find_licenses(
    text: Column | str, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Scan a full text for `templates`, returning a struct of `n_words` and `matches` sorted by position.

    Each match has a `start` and an exclusive `end` (zero-based word offsets), plus its template's `label`, `kind`
    and `confidence`. Words are runs of letters and digits, with ASCII letters lowercased. Matches from different
    templates may overlap and are all reported. A null or empty text has no words and no matches.
    """
    compiled = [(template, Automaton(template.markup)) for template in templates]
    return apply_text_udf(text, partial(_scan_texts, compiled), _SCAN_RESULT_TYPE)


def get_license_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of `matches`."""
    return sort_array(array_distinct(matches["label"]))
