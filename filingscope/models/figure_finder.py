"""An offline chat model for questions that have no regex pattern."""

import json
import re
from dataclasses import dataclass

from filingscope.functions.prompts import Prompt
from filingscope.models.extractors import ChatCall


def _tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


@dataclass(frozen=True)
class NumericTokenChatModel:
    """Extracts every word containing a digit from the sentences that mention the variable's first token."""

    prompt: Prompt = Prompt()

    name = "figure-finder"
    free = True

    def open(self) -> ChatCall:
        def generate_reply(_: str, user: str) -> str:
            variable, context = self.prompt.variable_and_context(user)
            keywords = set(_tokenize(variable)[:1])
            sentences = [
                sentence
                for sentence in re.split(r"\n|\. ", context)
                if keywords.intersection(_tokenize(sentence))
            ]
            matches = [
                (word, sentence)
                for sentence in sentences
                for word in sentence.split(" ")
                if re.search("[0-9]", word)
            ]
            quote = matches[0][1] if matches else None
            return json.dumps(
                {"variable": variable, "values": list(dict(matches)), "context": quote}
            )

        return generate_reply
