"""The jobs: loading the film model, lookups, reports, documents, views, searches and the star schema."""
