"""The model graph and everything built on it: marts, metrics, saved queries, analytics, builds and table maintenance."""
