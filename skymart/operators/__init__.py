"""DataFrame -> DataFrame operators: snapshot parsing, facts, star schema, KPIs and reports."""
