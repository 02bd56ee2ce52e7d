WITH cases AS (
    SELECT *, least(greatest(prob, 1e-12), 1 - 1e-12) AS p,
           least(greatest(class_probs[true_class + 1], 1e-12), 1 - 1e-12) AS own
    FROM class_predictions
)
SELECT prediction_id, model_name,
       if(truth IN (0, 1) AND isfinite(prob), -ln(if(truth = 1, p, 1 - p)), NULL) AS binary_loss,
       if(true_class BETWEEN 0 AND 3 AND len(class_probs) = 4 AND len([q FOR q IN class_probs IF isfinite(q)]) = 4,
          -ln(own), NULL) AS categorical_loss,
       if(truth IN (0, 1) AND isfinite(margin), greatest(0, 1 - (2 * truth - 1) * margin), NULL) AS hinge_loss
FROM cases
