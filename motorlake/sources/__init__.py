"""External data sources: releases, snapshots, monthly files and inflation API responses."""
