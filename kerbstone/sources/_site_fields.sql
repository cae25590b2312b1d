@field(desc_distrito_local), @field(desc_barrio_local), @field(desc_vial_edificio), @field(num_edificio),
@field(coordenada_x_local), @field(coordenada_y_local), @field(desc_situacion_local), @field(rotulo)
