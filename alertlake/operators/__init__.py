"""DataFrame operators: projections, counts, keyed-table merges, frame decoding."""
