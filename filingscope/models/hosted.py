"""Adapters for hosted services whose clients expose ``embeddings.create`` and ``chat.completions.create``.

An adapter stores a client factory, never the client itself. Each task creates its own client, so credentials stay in
the executors' environment and never appear in a query plan or table.
"""

import importlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from filingscope.models.embedders import EmbedCall
from filingscope.models.extractors import ChatCall
from filingscope.models.pacing import PacedModel, Retries
from filingscope.settings import Pacing

CLIENT_SETTING = "spark.filingscope.client"
EMBEDDING_MODEL_SETTING = "spark.filingscope.embeddingModel"
CHAT_MODEL_SETTING = "spark.filingscope.chatModel"
MAX_TASKS_SETTING = "spark.filingscope.maxCallingTasks"
RATE_SETTING = "spark.filingscope.callsPerSecond"

# Default hosted models, used unless overridden in the session config.
DEFAULT_EMBEDDING_MODEL = "text-embedding-3-small"
DEFAULT_CHAT_MODEL = "gpt-4o-mini"


@dataclass(frozen=True)
class HostedEmbedder(PacedModel):
    connect: Callable[[], object]
    name: str = DEFAULT_EMBEDDING_MODEL
    retries: Retries = Retries()
    pacing: Pacing = Pacing()

    def open_unpaced(self) -> EmbedCall:
        create = partial(self.connect().embeddings.create, model=self.name)
        return lambda texts: [item.embedding for item in create(input=texts).data]


@dataclass(frozen=True)
class HostedChat(PacedModel):
    connect: Callable[[], object]
    name: str = DEFAULT_CHAT_MODEL
    retries: Retries = Retries()
    pacing: Pacing = Pacing()

    def open_unpaced(self) -> ChatCall:
        options = {
            "model": self.name,
            "temperature": 0,
            "response_format": {"type": "json_object"},
        }
        create = partial(self.connect().chat.completions.create, **options)

        def generate_reply(system: str, user: str) -> str:
            messages = [
                {"role": role, "content": text}
                for role, text in (("system", system), ("user", user))
            ]
            return create(messages=messages).choices[0].message.content

        return generate_reply


def _connect(factory: str):
    module, _, name = factory.partition(":")
    return getattr(importlib.import_module(module), name)()


class NoHostedModelError(RuntimeError):
    """Raised when a job requires a hosted model but no client is configured."""


def get_hosted_models(spark: SparkSession) -> tuple[HostedEmbedder, HostedChat]:
    """Build the hosted models from the session config, which must specify a client factory as ``module:callable``."""
    factory = spark.conf.get(CLIENT_SETTING, None)
    if not factory:
        raise NoHostedModelError(
            f"set {CLIENT_SETTING} to the factory of a client, written as module:callable"
        )
    connect = partial(_connect, factory)
    max_tasks = spark.conf.get(MAX_TASKS_SETTING, str(Pacing.max_tasks))
    rate = spark.conf.get(RATE_SETTING, None)
    pacing = Pacing(int(max_tasks), calls_per_second=float(rate) if rate else None)
    return (
        HostedEmbedder(
            connect,
            spark.conf.get(EMBEDDING_MODEL_SETTING, DEFAULT_EMBEDDING_MODEL),
            pacing=pacing,
        ),
        HostedChat(
            connect,
            spark.conf.get(CHAT_MODEL_SETTING, DEFAULT_CHAT_MODEL),
            pacing=pacing,
        ),
    )
