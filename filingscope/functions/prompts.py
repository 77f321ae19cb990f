"""Prompt templates for chat models."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

# Delimiter between the retrieved chunks in a context.
CHUNK_SEPARATOR = "\n\n---\n\n"


@dataclass(frozen=True)
class Prompt:
    """Message templates. ``<filing_type>``, ``<variable>`` and ``<context>`` are placeholders; the rest is literal."""

    system: str = (
        "You read passages of a company's <filing_type> report and list the values that are asked for. "
        "Report only explicitly stated values; never estimate or calculate one."
    )
    user: str = (
        "Form: <filing_type>\n"
        "Variable: <variable>\n"
        "Task: list every distinct value that the passages give for this variable, each of them once. "
        "Write numbers without units or currency signs. Give one name per entry. "
        "Give an empty list if the passages state no value.\n"
        'Answer: one JSON object and nothing else, with the keys "variable" (as named above), '
        '"values" (a list of strings) and "context" (a short quote that supports the values).\n'
        "Passages:\n<context>"
    )

    def messages(
        self, filing_type: Column, variable: Column, context: Column
    ) -> tuple[Column, Column]:
        """Render the system and user messages."""
        placeholders = {
            "<filing_type>": filing_type,
            "<variable>": variable,
            "<context>": context,
        }

        def render(template: str) -> Column:
            parts = re.split(f"({'|'.join(placeholders)})", template)
            return concat(
                *[
                    placeholders[part] if part in placeholders else lit(part)
                    for part in parts
                ]
            )

        return render(self.system), render(self.user)

    def variable_and_context(self, user_message: str) -> tuple[str, str]:
        """Parse the variable and context from a rendered user message. The template must not repeat a placeholder."""
        placeholder_patterns = {
            "<filing_type>": ".*?",
            "<variable>": "(?P<variable>.*)",
            "<context>": "(?P<context>.*)",
        }
        parts = re.split(f"({'|'.join(placeholder_patterns)})", self.user)
        pattern = "".join(
            placeholder_patterns.get(part) or re.escape(part) for part in parts
        )
        match = re.fullmatch(pattern, user_message, re.DOTALL)
        return match["variable"], match["context"]
