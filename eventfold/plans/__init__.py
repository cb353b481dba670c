"""Jobs composed from the operators: replay, history, search documents, reports."""
