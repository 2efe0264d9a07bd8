"""Small logistic regressions, fitted on the driver over a bounded sample."""

import numpy as np


class Logistic:
    """Ridge-penalised logistic regression on standardised inputs."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 50):
        inputs, labels = np.asarray(inputs, dtype=float), np.asarray(labels, dtype=float)
        self.mean = inputs.mean(axis=0)
        self.scale = inputs.std(axis=0) + 1e-9
        x = self._inputs(inputs)
        penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
        # one imagined row of each label keeps the intercept finite
        self.weights = np.zeros(x.shape[1])
        self.weights[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (labels - p) - penalty @ self.weights
            step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty, slope)
            self.weights += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break

    def _inputs(self, inputs: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(inputs)), np.clip((inputs - self.mean) / self.scale, -20, 20)])

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Log odds of label 1, between -30 and 30."""
        return np.clip(self._inputs(np.asarray(inputs, dtype=float)) @ self.weights, -30, 30)
