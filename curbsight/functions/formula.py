"""Helpers for building Spark SQL expression strings.

The functions in this package take column names or SQL fragments. This keeps arithmetic readable
and sends a whole expression to the JVM in one call instead of one call per operator.
"""

from __future__ import annotations


def double(value: float) -> str:
    """Return an exact SQL double literal. Spark would parse a bare ``1.5`` as a decimal."""
    return f"({float(value)!r}D)"


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in order, and then ``body``, which can reference them by name.

    Spark does not eliminate common subexpressions inside lambdas, so expensive values are bound to a
    lambda variable.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def point(x: str, y: str) -> str:
    """Return SQL for a point struct."""
    return f"named_struct('x', {x}, 'y', {y})"


def norm(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean norm of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"
