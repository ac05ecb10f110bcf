"""Models trained on the star schema: price drivers, depreciation and brand segmentation."""
