"""Column expressions: alert time forms, binary frame slicing and count documents."""
