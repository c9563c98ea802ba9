"""Models trained on the registry to suggest values and flag likely errors for curators."""
