"""The warehouse's models: silver, star schema, marts, analyses, history and quality."""
