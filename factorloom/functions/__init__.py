"""Row-level formulas, built as Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

Strings are used instead of ``Column`` objects because the factor formulas have hundreds of terms.
Each ``Column`` operator takes several JVM calls, whereas a whole SQL expression takes one.
"""
