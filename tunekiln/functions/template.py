"""Chat templates rendered as Spark column expressions.

A template is four strings: the text before a role, the text between role and
content, the terminator after content, and an optional generation prompt.
Messages are joined with no separator, nothing is trimmed, and no default
system message or begin-of-sequence text is added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    role_prefix: str
    role_suffix: str
    terminator: str
    generation_prompt: str = ""
    response_marker: tuple[str, ...] = ()

    def render(self, messages: Column, add_generation_prompt: bool = False) -> Column:
        """One string per conversation. A null role or content raises instead
        of being dropped silently (``array_join`` skips null elements)."""
        body = F.array_join(F.transform(messages, lambda m: F.concat(
            F.lit(self.role_prefix), m["role"], F.lit(self.role_suffix),
            m["content"], F.lit(self.terminator))), "")
        if add_generation_prompt and self.generation_prompt:
            body = F.concat(body, F.lit(self.generation_prompt))
        bad = F.exists(messages, lambda m: m.isNull() | m["role"].isNull()
                       | m["content"].isNull())
        return F.when(bad, F.raise_error(F.lit("render: message with null role or content"))
                      ).otherwise(body)


#: Header-style template of the Llama 3 family: '<|start_header_id|>' role
#: '<|end_header_id|>' two newlines, content, '<|eot_id|>'. The generation
#: prompt is empty, as in the training runs. The response marker is the three
#: tokens of the assistant header, without the newlines.
LLAMA3 = ChatTemplate(
    role_prefix="<|start_header_id|>",
    role_suffix="<|end_header_id|>\n\n",
    terminator="<|eot_id|>",
    generation_prompt="",
    response_marker=("<|start_header_id|>", "assistant", "<|end_header_id|>"),
)

#: ChatML template: '<|im_start|>' role newline, content, '<|im_end|>' newline.
#: The response marker ends with the newline, so a tokenizer that takes several
#: newlines as one token does not find it before a reply that starts with one.
CHATML = ChatTemplate(
    role_prefix="<|im_start|>",
    role_suffix="\n",
    terminator="<|im_end|>\n",
    generation_prompt="<|im_start|>assistant\n",
    response_marker=("<|im_start|>", "assistant", "\n"),
)
