"""Fill-in-the-middle (FIM): move a random span to the end of a text to train models on infilling.

Follows Bavarian et al., "Efficient training of language models to fill in the middle", 2022. All
random choices derive from a hash of the seed and document id, so reruns and task retries are
deterministic. No shuffle is needed: ``swar`` finds the split points and the JVM joins the segments.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm.arrays import slice_batches
from rangebook.llm.frames import columns_except, unique_column_name, sanitized_text
from rangebook.llm.swar import UNITS, Units

_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment. A token must not overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        pairs = list(product(self.all, repeat=2))
        is_nested = sum(a in b for a, b in pairs) > len(self.all)
        if is_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                "Sentinels that overlap cannot be told from the text around them"
            )

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame,
    unit: str = "word",
    percent: int = 50,
    spm_percent: int = 50,
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split about ``percent`` of the texts at two ``unit`` boundaries and reorder the segments.

    ``unit`` is ``character``, ``word`` or ``line``. Adds ``n_units``, ``form``, ``output``, and the
    lengths ``prefix_chars`` and ``middle_chars`` in code points. ``form`` is ``spm`` (suffix,
    prefix, middle) for about ``spm_percent`` of the split texts and ``psm`` for the rest.

    Texts that are not sampled, are null or empty, or contain a sentinel get the form ``plain`` and
    null lengths. Split points may coincide or fall at either end, producing an empty segment. Rows
    with the same id get the same random draws, and a null id is hashed as an empty string.
    """
    if unit not in UNITS:
        raise ValueError(f"A unit is one of {', '.join(UNITS)}")

    @F.arrow_udf(", ".join(f"{name} long" for name in _SPLIT_FIELDS))
    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            [texts, first_draw, second_draw], ["text", "first", "second"]
        )
        return pa.concat_arrays(
            [_compute_splits(chunk, unit) for chunk in slice_batches([batch])]
        )

    text = sanitized_text()
    plan_col = unique_column_name(docs.columns)
    first_draw, second_draw, sample_draw, form_draw = _seeded_hashes(seed)
    is_plain = (F.octet_length(text) == 0) | (sample_draw % 100 >= percent)
    for sentinel in sentinels.all:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(form_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    with_plan = docs.withColumn(
        plan_col, find_splits(text, first_draw, second_draw).withField("form", form)
    )
    results = _build_fim_columns(text, F.col(plan_col), sentinels)
    return with_plan.select(
        *columns_except(docs, results),
        *(value.alias(name) for name, value in results.items()),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert ``fill_in_middle``, recovering the exact text from its ``output`` and ``form``."""

    def text_before(text: Column, sentinel: str) -> Column:
        return F.substring_index(text, sentinel, 1)

    def text_after(text: Column, sentinel: str) -> Column:
        return F.substring_index(text, sentinel, -1)

    context = text_before(output, sentinels.middle)
    prefix = text_before(text_after(context, sentinels.prefix), sentinels.suffix)
    suffix = text_before(text_after(context, sentinels.suffix), sentinels.prefix)
    restored = F.concat(prefix, text_after(output, sentinels.middle), suffix)
    return F.when(form == "plain", output).otherwise(restored)


def _seeded_hashes(seed: int) -> list[Column]:
    """Return the first four unsigned 32-bit integers of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _compute_splits(batch: pa.RecordBatch, unit: str) -> pa.StructArray:
    texts, *draws = batch.columns
    units = Units.of(texts, unit)
    characters = Units.of(texts, "character")
    n_units = units.counts()
    start, end = np.sort(
        [units.bytes_in(draw.to_numpy() % (n_units + 1)) for draw in draws], 0
    )
    start_char = characters.units_in(start)
    end_char = characters.units_in(end)
    fields = [n_units, start, end - start, start_char, end_char - start_char]
    return pa.StructArray.from_arrays(fields, _SPLIT_FIELDS)


def _build_fim_columns(
    text: Column, plan: Column, sentinels: Sentinels
) -> dict[str, Column]:
    def build_segment(sentinel: str, byte_offset: Column, *n_bytes: Column) -> Column:
        segment = F.substr(text.cast("binary"), byte_offset + 1, *n_bytes)
        return F.concat(F.lit(sentinel), segment.cast("string"))

    prefix = build_segment(sentinels.prefix, F.lit(0), plan.prefix_bytes)
    middle = build_segment(sentinels.middle, plan.prefix_bytes, plan.middle_bytes)
    suffix = build_segment(sentinels.suffix, plan.prefix_bytes + plan.middle_bytes)
    output = (
        F.when(plan.form == "psm", F.concat(prefix, suffix, middle))
        .when(plan.form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return {
        "n_units": plan.n_units,
        "form": plan.form,
        "prefix_chars": F.when(plan.form != "plain", plan.prefix_chars),
        "middle_chars": F.when(plan.form != "plain", plan.middle_chars),
        "output": output,
    }
