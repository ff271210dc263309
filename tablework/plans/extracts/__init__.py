"""Small recurring extracts for finance and operations. Each can be exported as is."""
