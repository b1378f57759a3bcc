"""Readers and writers: landed pages, the territorial register, a relational database."""
