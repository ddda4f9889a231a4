"""Record linkage without a shared join key: household resolution, service lineage and orphan router matching."""
