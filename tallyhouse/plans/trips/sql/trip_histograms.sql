SELECT * FROM histograms
