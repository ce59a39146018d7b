"""Statistical estimates: sketches, resampling, survival curves, odds and regressions."""
