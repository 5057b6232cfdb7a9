"""Row-local ``Column`` rules used by cleaning and by the queries."""
