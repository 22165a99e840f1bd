"""Writers for the published outputs and their corresponding readers."""
