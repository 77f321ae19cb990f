"""The variable catalog, used as a lookup table or loaded as settings for jobs that search for every variable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, when

from filingscope.functions.vectors import is_usable
from filingscope.settings import Variable

VARIABLES_PER_READ = 1000


def load_catalog(catalog: DataFrame) -> list[Variable]:
    """Load all variables in name order with keyset pagination, omitting null array elements and invalid query vectors."""
    entries = catalog.select(
        "variable",
        "query",
        "pattern",
        array_compact("sections").alias("sections"),
        array_compact("keywords").alias("keywords"),
        when(is_usable("query_embedding"), col("query_embedding")).alias("vector"),
    )
    rows = page = entries.orderBy("variable").take(VARIABLES_PER_READ)
    while len(page) == VARIABLES_PER_READ:
        page = (
            entries.filter(col("variable") > page[-1].variable)
            .orderBy("variable")
            .take(VARIABLES_PER_READ)
        )
        rows = rows + page
    return [
        Variable(
            name=row.variable,
            query=row.query,
            sections=tuple(row.sections or ()),
            keywords=tuple(row.keywords or ()),
            pattern=row.pattern,
            recorded_vector=tuple(row.vector) if row.vector else None,
        )
        for row in rows
    ]
