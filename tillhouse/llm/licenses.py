"""Detect license names, statements and full texts in documents, and filter a corpus by license.

All templates are compiled into one automaton and matched in a single scan with no shuffle. All of a template's required
words must match exactly, so a license with an added or modified clause is not reported as the original.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Words,
    character_positions,
    make_list_array,
    make_struct_array,
    to_utf8,
)
from tillhouse.llm.frames import annotate
from tillhouse.llm.license_templates import STATEMENT, TEMPLATES, Template
from tillhouse.llm.templates import WORD_BYTES, TemplateAutomaton

LICENSE_MATCH_SCHEMA = """n_words long, licenses array<struct<
    label: string, confidence: double, template: int, first_word: long, n_words: long, start: long, end: long>>"""


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_wildcard_words: int = 30,
) -> DataFrame:
    """Add `n_words`, the word count of `text`, and `licenses`, its matches sorted by start position and template.

    Each match has the template's `label`, `confidence` and index in `templates`, a 0-based `first_word`, its length
    `n_words`, and `start` and exclusive `end` offsets in code points. Matches may overlap, but a match contained in
    another match of the same template is dropped. A template wildcard matches up to `max_wildcard_words` words.

    Null text has zero words, and long texts are never truncated. Duplicate rows are preserved, and empty input gives
    empty output. Existing `n_words` and `licenses` columns are replaced; all other columns pass through.
    """
    automaton = TemplateAutomaton(
        [template.markup for template in templates], max_wildcard_words
    )
    labels = pa.array([template.label for template in templates], pa.string())
    confidences = np.array([template.confidence for template in templates], float)

    def match_templates(texts: pa.Array) -> dict[str, object]:
        words = Words.of(pc.ascii_lower(texts), WORD_BYTES)
        start_word, template_idx, end_word = automaton.matches(words).T
        text_idx, (data, text_starts) = np.searchsorted(
            words.offsets, start_word, "right"
        ) - 1, to_utf8(texts)
        byte_offsets = np.stack(
            [text_starts[text_idx], words.starts[start_word], words.ends[end_word - 1]]
        )
        text_start_char, start_char, end_char = character_positions(data, byte_offsets)
        matches = make_struct_array(
            label=labels.take(template_idx),
            confidence=confidences[template_idx],
            template=template_idx,
            first_word=start_word - words.offsets[text_idx],
            n_words=end_word - start_word,
            start=start_char - text_start_char,
            end=end_char - text_start_char,
        )
        return {
            "n_words": np.diff(words.offsets),
            "licenses": make_list_array(
                matches, np.searchsorted(start_word, words.offsets)
            ),
        }

    return annotate(documents, match_templates, LICENSE_MATCH_SCHEMA)


def drop_licensed(
    documents: DataFrame,
    labels: Collection[str],
    min_confidence: float = STATEMENT,
    templates: Sequence[Template] = TEMPLATES,
) -> DataFrame:
    """Drop rows whose `text` matches any of `labels` with at least `min_confidence`. Other rows are unchanged."""
    unknown_labels = set(labels) - {template.label for template in templates}
    if unknown_labels:
        raise ValueError(
            f"No template has the label {', '.join(sorted(unknown_labels))}."
        )
    selected_templates = [
        t for t in templates if t.label in labels and t.confidence >= min_confidence
    ]
    annotated_df = find_licenses(
        documents.select(F.struct("*").alias("row"), "text"), selected_templates
    )
    return annotated_df.filter(F.size("licenses") == 0).select("row.*")
