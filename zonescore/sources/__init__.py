"""Readers, cleaners and writers: text exports, stored weights, the score table, versioned folders."""
