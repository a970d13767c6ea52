"""Record linkage without a shared key: cars to drivers, laps to tyres, and duplicate entities."""
