"""The size up to which a catalog is planned from, and that of the tasks that sum up persons."""

from pyspark.sql import DataFrame

# Most surveys of one catalog. Tables with a few rows per survey are broadcast,
# so this bounds them too.
MAX_BROADCAST_ROWS = 200_000
# Persons that one task sums up, on average. Their sums can take a few kilobytes a person.
PERSONS_PER_TASK = 100_000


def dealt(persons: DataFrame, *keys: str) -> DataFrame:
    """``persons`` with those of equal ``keys`` in one task, in more tasks the more persons there are.

    Left to itself, Spark goes by the packed size of the rows, which says little about that of their sums.
    """
    tasks = -(-persons.count() // PERSONS_PER_TASK)
    return persons.repartition(max(tasks, persons.sparkSession.sparkContext.defaultParallelism), *keys)
