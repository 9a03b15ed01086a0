"""Sessions in which a reader's role alone decides which values their SQL reaches.

A role session knows the relations of a namespace under their own names, as views that mask
them for the role. Before a query runs, the relations in its analysed plan are checked: all of
them must be such views, however the query names them. Other namespaces, stored files named by
path, cached data of other sessions and functions that call Java code are refused, while a text
that merely contains such a name is no relation and passes. Only queries are run, no commands.

This guards against readers who can only hand in SQL, not against those who can run Python in
the session or read the storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.masking import DEFAULT_METHODS, DEFAULT_POLICIES, publish_masked, roles_held_by

# Plan nodes that hold no stored rows: literal rows, ranges and references within the query.
ROWS_OF_THE_QUERY = {"OneRowRelation", "Range", "LocalRelation", "CTERelationRef"}
# Expressions that call any Java method by its name.
CALLS_JAVA = {"CallMethodViaReflection"}


def _each(sequence) -> Iterator:
    """The elements of a sequence of the JVM."""
    return (sequence.apply(at) for at in range(sequence.size()))


def _forbidden(node, namespace: str) -> Iterator[str]:
    """What a plan reaches besides the views of ``namespace``."""
    kind = node.getClass().getSimpleName()
    if kind == "View":
        name = node.desc().identifier()
        if name.database().isDefined() and name.database().get() == namespace:
            return
        yield name.unquotedString()
    below = [*_each(node.children()), *_each(node.innerChildren())]
    if not below and kind not in ROWS_OF_THE_QUERY:
        yield kind
    for expression in _each(node.expressions()):
        yield from _java_calls(expression)
    for other in below:
        yield from _forbidden(other, namespace)


def _java_calls(expression) -> Iterator[str]:
    if expression.getClass().getSimpleName() in CALLS_JAVA:
        yield expression.prettyName()
    for other in _each(expression.children()):
        yield from _java_calls(other)


@dataclass(frozen=True)
class RoleSession:
    """A session bound to ``role``; ``namespace`` holds the views that mask for it."""

    role: str
    namespace: str
    _session: SparkSession

    def sql(self, query: str) -> DataFrame:
        """The rows of one SQL query as the role sees them.

        Raises ``PermissionError`` if the query reaches anything but the role's own views, and
        ``AnalysisException`` for anything that is no query.
        """
        # In parentheses nothing but a query is valid, so no command can take effect here.
        found = self._session.sql(f"SELECT * FROM ({query.strip().rstrip(';')}\n)")
        beyond = sorted(set(_forbidden(found._jdf.queryExecution().analyzed(), self.namespace)))
        if beyond:
            raise PermissionError(f"{self.role} may only query the relations of {self.namespace}, not {', '.join(beyond)}")
        return found


def open_role_sessions(
    spark: SparkSession,
    database: str,
    roles: Iterable[str],
    grants: DataFrame,
    policies: dict[str, str] = DEFAULT_POLICIES,
    methods: dict[str, str] = DEFAULT_METHODS,
) -> dict[str, RoleSession]:
    """One session per role (upper case) for the relations of ``database``.

    Roles with equal clearances share their views, in the namespace
    ``<database>_as_<clearances>``. The views read the current rows; relations added later, or
    tagged anew, show after sessions are opened again.
    """
    clearances = sorted({role.upper() for role in policies.values()})
    sessions, published = {}, set()
    for role, held in roles_held_by(grants, tuple(roles)).items():
        own = [clearance.lower() for clearance in clearances if clearance in held]
        namespace = f"{database}_as_{'_and_'.join(own) or 'uncleared'}".lower()
        if namespace not in published:
            publish_masked(spark, database, namespace, held, policies, methods)
            published.add(namespace)
        session = spark.newSession()
        session.catalog.setCurrentDatabase(namespace)
        sessions[role] = RoleSession(role, namespace, session)
    return sessions
