"""DataFrame -> DataFrame operators: joins, event numbering, timelines, reshaping."""
