"""A hosted service, made up for the tests, that notes every call in a folder so that tasks can be counted."""

import json
import re
import sys
import time
import uuid
from pathlib import Path
from types import SimpleNamespace

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ServiceError(Exception):
    def __init__(self, status_code: int, headers: dict | None = None):
        super().__init__(status_code)
        self.status_code = status_code
        self.response = SimpleNamespace(headers=headers)


class FakeService:
    """Embeds a text as its numbers of words and digits, and reads every dollar figure from a prompt."""

    def __init__(
        self, folder: Path, refuses: str | None = None, garbles: str | None = None
    ):
        self.folder = folder
        self.refuses = refuses
        self.garbles = garbles
        folder.mkdir(exist_ok=True)

    def connect(self):
        completions = SimpleNamespace(create=self._chat)
        embeddings = SimpleNamespace(create=self._embed)
        return SimpleNamespace(
            embeddings=embeddings, chat=SimpleNamespace(completions=completions)
        )

    def calls(self, kind: str) -> list[dict]:
        return [json.loads(path.read_text()) for path in self.folder.glob(f"{kind}-*")]

    def texts_sent(self) -> list[str]:
        return sorted(text for call in self.calls("embed") for text in call["input"])

    def _note(self, kind: str, arguments: dict, text: str) -> None:
        (self.folder / f"{kind}-{uuid.uuid4()}").write_text(json.dumps(arguments))
        if self.refuses and self.refuses in text:
            raise ServiceError(400)

    def _embed(self, **arguments):
        self._note("embed", arguments, " ".join(arguments["input"]))
        vectors = [
            [len(text.split()), sum(map(str.isdigit, text))]
            for text in arguments["input"]
        ]
        return SimpleNamespace(
            data=[SimpleNamespace(embedding=vector) for vector in vectors]
        )

    def _chat(self, **arguments):
        prompt = arguments["messages"][-1]["content"]
        self._note("chat", arguments, prompt)
        body = json.dumps({"values": re.findall(r"\$([0-9,]+)", prompt)})
        content = body[:-1] if self.garbles and self.garbles in prompt else body
        return SimpleNamespace(
            choices=[SimpleNamespace(message=SimpleNamespace(content=content))]
        )


class RateLimitedService(FakeService):
    """Also notes when each call arrives, and turns away every fourth call of a client with a wait that it names."""

    WAIT_SECONDS = 0.2
    _arrived = 0

    def arrivals(self) -> list[float]:
        return sorted(self.calls("arrival"))

    def _note(self, kind: str, arguments: dict, text: str) -> None:
        super()._note("arrival", time.time(), "")
        self._arrived += 1
        if self._arrived % 4 == 0:
            raise ServiceError(429, {"Retry-After": str(self.WAIT_SECONDS)})
        super()._note(kind, arguments, text)


class RecordingEmbedder:
    """Any embedder as one that is not free, with its calls noted like those of a ``FakeService``."""

    def __init__(self, embedder, folder: Path):
        self.name = embedder.name
        self._embedder = embedder
        self.service = FakeService(folder)

    def open(self):
        embed = self._embedder.open()
        note = self.service.connect().embeddings.create
        return lambda texts: note(input=texts) and embed(texts)
