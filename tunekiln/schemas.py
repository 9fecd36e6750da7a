"""Declared schemas of the raw tables and of the records the jobs produce.

Inputs are checked against these before any row is read, so a drifted column
type fails at plan time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])
MESSAGES = T.ArrayType(MESSAGE)

SFT_CHATS = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("messages", MESSAGES),
    T.StructField("source", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CHAT_TURNS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

PREF_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("prompt", MESSAGES),
    T.StructField("chosen", MESSAGES),
    T.StructField("rejected", MESSAGES),
    T.StructField("annotator_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TOKEN_LOGPROBS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("logprobs", T.ArrayType(T.DoubleType())),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("scored_at", T.TimestampType()),
])

RUN_LOG_LINES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

STEP_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("logged_at", T.TimestampType()),
])

EVAL_PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("sample", T.IntegerType()),
    T.StructField("output", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CODE_VERDICTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("sample", T.IntegerType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("checked_at", T.TimestampType()),
])

SAFETY_VERDICTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("sample", T.IntegerType()),
    T.StructField("refused", T.BooleanType()),
    T.StructField("harmful", T.BooleanType()),
    T.StructField("judged_at", T.TimestampType()),
])

EVAL_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("prompt_safe", T.BooleanType()),
])

EVAL_CONSTRAINTS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("arg", T.StringType()),
])

#: Raw tables by name, as they are laid out in a tables folder.
TABLES: dict[str, T.StructType] = {
    "sft_chats": SFT_CHATS,
    "conversations": CHAT_TURNS,
    "pref_pairs": PREF_PAIRS,
    "token_logprobs": TOKEN_LOGPROBS,
    "run_log_lines": RUN_LOG_LINES,
    "step_metrics": STEP_METRICS,
    "eval_predictions": EVAL_PREDICTIONS,
    "code_verdicts": CODE_VERDICTS,
    "safety_verdicts": SAFETY_VERDICTS,
    "eval_items": EVAL_ITEMS,
    "eval_constraints": EVAL_CONSTRAINTS,
}


class SchemaMismatch(ValueError):
    """A source's columns do not have the declared types."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        have = {f.name: f.dataType for f in found.fields}
        return all(f.name in have and _compatible(have[f.name], f.dataType)
                   for f in wanted.fields)
    if isinstance(wanted, T.ArrayType):
        return isinstance(found, T.ArrayType) and _compatible(found.elementType,
                                                              wanted.elementType)
    if isinstance(wanted, T.MapType):
        return (isinstance(found, T.MapType)
                and _compatible(found.keyType, wanted.keyType)
                and _compatible(found.valueType, wanted.valueType))
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(found) is type(wanted)


def check_schema(found: T.StructType, wanted: T.StructType, what: str) -> None:
    """Raise SchemaMismatch naming every declared column that is missing or
    has another type. Extra columns are allowed."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"{field.name}: {have[field.name].simpleString()} "
                            f"is not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
